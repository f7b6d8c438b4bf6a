-- The update tables as an extract of their own.
sent_customers AS (SELECT * EXCLUDE (batch_id, run_id) FROM customer_updates),
sent_products AS (SELECT * EXCLUDE (batch_id, run_id) FROM product_updates),
sent_orders AS (SELECT * EXCLUDE (batch_id, run_id) FROM order_updates),
sent_order_items AS (SELECT * EXCLUDE (batch_id, run_id) FROM order_item_updates)
