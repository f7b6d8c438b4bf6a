-- uses: datasets
-- uses: checked_rows
-- uses: delivered_values
-- uses: silver_tables
WITH broken AS (
    SELECT child.row_id
    FROM delivered_values AS child
    JOIN foreign_keys USING (dataset, column_name)
    ANTI JOIN delivered_rows AS target ON target.dataset = parent AND target.record_key = value
),
keyed AS (
    SELECT 'bronze' AS layer, dataset, record_key, row_id IN (FROM broken) AS unresolved FROM delivered_rows
    UNION ALL SELECT 'silver', 'customers', customer_id, false FROM silver_customers
    UNION ALL SELECT 'silver', 'products', product_id, false FROM silver_products
    UNION ALL SELECT 'silver', 'orders', order_id, customer_id NOT IN (SELECT customer_id FROM silver_customers)
    FROM silver_orders
    UNION ALL SELECT 'silver', 'order_items', order_item_id,
        order_id NOT IN (SELECT order_id FROM silver_orders) OR product_id NOT IN (SELECT product_id FROM silver_products)
    FROM silver_order_items
)
SELECT layer, dataset, count(unresolved) AS row_count, count(record_key) AS filled_keys,
    count(DISTINCT record_key) AS distinct_keys, count(*) FILTER (unresolved) AS unresolved_rows,
    row_count = distinct_keys AND unresolved_rows = 0 AS is_intact
FROM (SELECT unnest(['bronze', 'silver']) AS layer, dataset FROM datasets) LEFT JOIN keyed USING (layer, dataset)
GROUP BY layer, dataset
