-- The delivered rows of all datasets in one shape, their single values, and the references between datasets.
delivered_rows AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id
    FROM (
        SELECT 'customers' AS dataset, sent.customer_id AS record_key, to_json(sent) AS sent, faults, source_file, received_at
        FROM customer_rows
        UNION ALL SELECT 'products', sent.product_id, to_json(sent), faults, source_file, received_at FROM product_rows
        UNION ALL SELECT 'orders', sent.order_id, to_json(sent), faults, source_file, received_at FROM order_rows
        UNION ALL SELECT 'order_items', sent.order_item_id, to_json(sent), faults, source_file, received_at FROM item_rows
    )
),
delivered_values AS (
    SELECT dataset, row_id, record_key, received_at, column_name, position,
        json_extract_string(sent, column_name) AS value,
        list_filter(faults, lambda fault: fault."column" = column_name)[1].reason AS fault
    FROM delivered_rows
    JOIN (SELECT dataset, unnest(data_columns) AS column_name, generate_subscripts(data_columns, 1) AS position FROM datasets)
    USING (dataset)
),
foreign_keys(dataset, column_name, parent) AS (
    VALUES ('orders', 'customer_id', 'customers'), ('order_items', 'order_id', 'orders'), ('order_items', 'product_id', 'products')
)
