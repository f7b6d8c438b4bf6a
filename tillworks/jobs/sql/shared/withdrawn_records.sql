-- What the deletions do to each row of Silver and the quarantine, and the Silver tables that are left.
withdrawn_keys AS (
    SELECT dataset, trim(record_key, ' ') AS record_key
    FROM (
        SELECT dataset, record_key, batch_id, true AS deletes FROM record_deletions
        UNION ALL SELECT 'customers', customer_id, batch_id, false FROM customer_updates
        UNION ALL SELECT 'products', product_id, batch_id, false FROM product_updates
        UNION ALL SELECT 'orders', order_id, batch_id, false FROM order_updates
        UNION ALL SELECT 'order_items', order_item_id, batch_id, false FROM order_item_updates
    )
    WHERE trim(record_key, ' ') != ''
    GROUP BY 1, 2
    HAVING max({batch_id: batch_id, deletes: deletes}).deletes
),
stored_rows AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id
    FROM (
        SELECT 'customers' AS table_name, 'customers' AS dataset, customer_id AS record_key,
            NULL AS customers, NULL AS orders, NULL AS products
        FROM silver_customers
        UNION ALL SELECT 'products', 'products', product_id, NULL, NULL, NULL FROM silver_products
        UNION ALL SELECT 'orders', 'orders', order_id, customer_id, NULL, NULL FROM silver_orders
        UNION ALL SELECT 'order_items', 'order_items', order_item_id, NULL, order_id, product_id FROM silver_order_items
        UNION ALL SELECT 'quarantine', dataset, record_key,
            if(dataset = 'orders', trim(source_record['customer_id'], ' '), NULL),
            if(dataset = 'order_items', trim(source_record['order_id'], ' '), NULL),
            if(dataset = 'order_items', trim(source_record['product_id'], ' '), NULL)
        FROM quarantine
    )
),
orders_of_withdrawn AS (
    FROM stored_rows WHERE customers IN (SELECT record_key FROM withdrawn_keys WHERE dataset = 'customers')
),
descendant_rows AS (
    FROM orders_of_withdrawn
    UNION ALL
    FROM stored_rows
    WHERE products IN (SELECT record_key FROM withdrawn_keys WHERE dataset = 'products')
        OR orders IN (SELECT record_key FROM withdrawn_keys WHERE dataset = 'orders')
        OR orders IN (SELECT record_key FROM orders_of_withdrawn)
),
row_fates AS MATERIALIZED (
    SELECT table_name, record_key, named IS NOT NULL AS withdrawn, coalesce(named, by_key, by_row, false) AS removed
    FROM stored_rows
    LEFT JOIN (SELECT *, true AS named FROM withdrawn_keys) USING (dataset, record_key)
    LEFT JOIN (SELECT DISTINCT dataset, record_key, true AS by_key FROM descendant_rows) USING (dataset, record_key)
    LEFT JOIN (SELECT row_id, true AS by_row FROM descendant_rows) USING (row_id)
),
left_silver_customers AS (
    FROM silver_customers ANTI JOIN (FROM row_fates WHERE removed AND table_name = 'customers') ON customer_id = record_key
),
left_silver_products AS (
    FROM silver_products ANTI JOIN (FROM row_fates WHERE removed AND table_name = 'products') ON product_id = record_key
),
left_silver_orders AS (
    FROM silver_orders ANTI JOIN (FROM row_fates WHERE removed AND table_name = 'orders') ON order_id = record_key
),
left_silver_order_items AS (
    FROM silver_order_items ANTI JOIN (FROM row_fates WHERE removed AND table_name = 'order_items') ON order_item_id = record_key
)
