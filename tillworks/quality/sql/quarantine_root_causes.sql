-- uses: checked_rows
-- uses: silver_tables
WITH rejected AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id FROM quarantine
),
referring AS (
    SELECT row_id, dataset, record_key, root_dataset, nullif(trim(source_record[reference], ' '), '') AS root_key,
        list_contains(reasons, {reason: 'orphan_reference', "column": reference}) AS is_orphan
    FROM rejected
    JOIN (
        VALUES ('orders', 'customer_id', 'customers'), ('order_items', 'order_id', 'orders'),
            ('order_items', 'product_id', 'products')
    ) AS foreign_keys(dataset, reference, root_dataset) USING (dataset)
),
roots AS (
    SELECT dataset AS root_dataset, record_key AS root_key, 'rejected' AS root_state
    FROM (SELECT dataset, record_key, unnest(reasons).reason AS reason FROM rejected)
    WHERE reason NOT IN ('orphan_reference', 'parent_rejected')
    UNION
    SELECT root_dataset, root_key, 'absent' FROM referring WHERE is_orphan
),
blocked AS (
    SELECT root_dataset, root_key, dataset, row_id FROM referring
    UNION
    SELECT sale.root_dataset, sale.root_key, item.dataset, item.row_id
    FROM referring AS sale JOIN referring AS item ON item.root_key = sale.record_key
    WHERE sale.dataset = 'orders' AND item.root_dataset = 'orders'
)
SELECT root_dataset, root_key, root_state,
    count(*) FILTER (dataset = 'orders') AS blocked_orders, count(*) FILTER (dataset = 'order_items') AS blocked_items
FROM roots JOIN blocked USING (root_dataset, root_key)
GROUP BY ALL
