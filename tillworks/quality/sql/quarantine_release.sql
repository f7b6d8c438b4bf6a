-- uses: checked_rows
-- uses: silver_tables
-- uses: amended_extract
-- uses: checked_rows run=new_ source=amended
-- uses: silver_tables run=new_
WITH resent AS (
    SELECT 'customers' AS dataset, trim(customer_id, ' ') AS record_key FROM customer_updates
    UNION SELECT 'products', trim(product_id, ' ') FROM product_updates
    UNION SELECT 'orders', trim(order_id, ' ') FROM order_updates
    UNION SELECT 'order_items', trim(order_item_id, ' ') FROM order_item_updates
)
SELECT dataset, record_key, count(*) AS quarantined_rows,
    flatten(list(reasons)).list_transform(lambda entry: entry.reason).list_distinct().list_sort().array_to_string(',')
        AS former_reasons,
    count(resent.dataset) > 0 AS was_resent
FROM quarantine JOIN new_silver_keys USING (dataset, record_key) LEFT JOIN resent USING (dataset, record_key)
GROUP BY dataset, record_key
