-- The lineage of every row in the four update tables.
update_lineage AS (
    SELECT 'customers' AS dataset, batch_id, run_id, received_at, source_file FROM customer_updates
    UNION ALL SELECT 'products', batch_id, run_id, received_at, source_file FROM product_updates
    UNION ALL SELECT 'orders', batch_id, run_id, received_at, source_file FROM order_updates
    UNION ALL SELECT 'order_items', batch_id, run_id, received_at, source_file FROM order_item_updates
)
