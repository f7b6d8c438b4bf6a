-- The extract after all update batches.
amended_customers AS (
    FROM raw_customers UNION ALL BY NAME SELECT * EXCLUDE (batch_id, run_id) FROM customer_updates
),
amended_products AS (
    SELECT * EXCLUDE (batch_id, run_id)
    FROM (FROM raw_products UNION ALL BY NAME FROM product_updates)
    QUALIFY nullif(trim(product_id, ' '), '') IS NULL
        OR rank() OVER (PARTITION BY trim(product_id, ' ') ORDER BY batch_id DESC NULLS LAST) = 1
),
amended_orders AS (
    SELECT * EXCLUDE (batch_id, run_id)
    FROM (FROM raw_orders UNION ALL BY NAME FROM order_updates)
    QUALIFY nullif(trim(order_id, ' '), '') IS NULL
        OR rank() OVER (PARTITION BY trim(order_id, ' ') ORDER BY batch_id DESC NULLS LAST) = 1
),
amended_order_items AS (
    SELECT * EXCLUDE (batch_id, run_id)
    FROM (FROM raw_order_items UNION ALL BY NAME FROM order_item_updates)
    QUALIFY nullif(trim(order_item_id, ' '), '') IS NULL
        OR rank() OVER (PARTITION BY trim(order_item_id, ' ') ORDER BY batch_id DESC NULLS LAST) = 1
)
