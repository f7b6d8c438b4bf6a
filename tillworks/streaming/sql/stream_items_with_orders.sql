-- uses: checked_rows
SELECT order_item_id, order_id, product_id, customer_id, status,
    timezone('UTC', item.received_at) AS item_received_at, timezone('UTC', sale.received_at) AS order_received_at
FROM item_rows AS item JOIN order_rows AS sale USING (order_id)
WHERE item_received_at BETWEEN order_received_at - INTERVAL 168 HOUR AND order_received_at + INTERVAL 168 HOUR
