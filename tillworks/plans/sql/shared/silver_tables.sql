-- The distinct rows of each dataset with their reasons, the four Silver tables and the quarantine.
-- defaults: run=
${run}judged_customers AS (
    SELECT *,
        has_rivals AND has_winner AND updated_at < latest AS superseded,
        if(has_rivals AND NOT has_winner, [{reason: 'conflicting_duplicate', "column": 'customer_id'}], [])
            || faults AS reasons
    FROM (
        SELECT *,
            customer_id IS NOT NULL AND count(*) OVER same_key > 1 AS has_rivals,
            bool_and(updated_at IS NOT NULL) OVER same_key
                AND count(*) FILTER (updated_at = latest) OVER same_key = 1 AS has_winner
        FROM (
            SELECT *, max(updated_at) OVER (PARTITION BY customer_id) AS latest
            FROM ${run}customer_rows
            QUALIFY row_number() OVER (PARTITION BY text ORDER BY to_json(sent)::VARCHAR, source_file) = 1
        )
        WINDOW same_key AS (PARTITION BY customer_id)
    )
),
${run}silver_customers AS (
    SELECT customer_id, first_name, last_name, email, city, country, signup_date, updated_at
    FROM ${run}judged_customers
    WHERE len(reasons) = 0 AND NOT superseded
),
${run}judged_products AS (
    SELECT *,
        if(count(product_id) OVER (PARTITION BY product_id) > 1,
           [{reason: 'conflicting_duplicate', "column": 'product_id'}], []) || faults AS reasons
    FROM (
        FROM ${run}product_rows
        QUALIFY row_number() OVER (PARTITION BY text ORDER BY to_json(sent)::VARCHAR, source_file) = 1
    )
),
${run}silver_products AS (
    SELECT product_id, product_name, category, unit_price, is_active FROM ${run}judged_products WHERE len(reasons) = 0
),
${run}judged_orders AS (
    SELECT *,
        if(count(order_id) OVER (PARTITION BY order_id) > 1,
           [{reason: 'conflicting_duplicate', "column": 'order_id'}], [])
        || faults
        || CASE WHEN customer_id IS NULL OR customer_id IN (SELECT customer_id FROM ${run}silver_customers) THEN []
                WHEN customer_id IN (SELECT customer_id FROM ${run}customer_rows)
                THEN [{reason: 'parent_rejected', "column": 'customer_id'}]
                ELSE [{reason: 'orphan_reference', "column": 'customer_id'}] END AS reasons
    FROM (
        FROM ${run}order_rows
        QUALIFY row_number() OVER (PARTITION BY text ORDER BY to_json(sent)::VARCHAR, source_file) = 1
    )
),
${run}silver_orders AS (
    SELECT order_id, customer_id, order_date, status, channel FROM ${run}judged_orders WHERE len(reasons) = 0
),
${run}items_with_references AS (
    SELECT *,
        CASE WHEN order_id IS NULL OR order_id IN (SELECT order_id FROM ${run}silver_orders) THEN []
             WHEN order_id IN (SELECT order_id FROM ${run}order_rows)
             THEN [{reason: 'parent_rejected', "column": 'order_id'}]
             ELSE [{reason: 'orphan_reference', "column": 'order_id'}] END
        || CASE WHEN product_id IS NULL OR product_id IN (SELECT product_id FROM ${run}silver_products) THEN []
                WHEN product_id IN (SELECT product_id FROM ${run}product_rows)
                THEN [{reason: 'parent_rejected', "column": 'product_id'}]
                ELSE [{reason: 'orphan_reference', "column": 'product_id'}] END AS reference_faults
    FROM ${run}item_rows
),
${run}judged_items AS (
    SELECT *,
        if(count(order_item_id) OVER (PARTITION BY order_item_id) > 1,
           [{reason: 'conflicting_duplicate', "column": 'order_item_id'}], []) || faults || reference_faults AS reasons
    FROM (
        FROM ${run}items_with_references
        QUALIFY row_number() OVER (PARTITION BY text ORDER BY to_json(sent)::VARCHAR, source_file) = 1
    )
),
${run}silver_order_items AS (
    SELECT order_item_id, order_id, product_id, quantity, unit_price FROM ${run}judged_items WHERE len(reasons) = 0
),
${run}judged AS (
    SELECT 'customers' AS dataset, customer_id AS record_key, superseded, reasons, to_json(sent) AS sent, source_file
    FROM ${run}judged_customers
    UNION ALL SELECT 'products', product_id, false, reasons, to_json(sent), source_file FROM ${run}judged_products
    UNION ALL SELECT 'orders', order_id, false, reasons, to_json(sent), source_file FROM ${run}judged_orders
    UNION ALL SELECT 'order_items', order_item_id, false, reasons, to_json(sent), source_file FROM ${run}judged_items
),
${run}silver_keys AS (
    SELECT dataset, record_key FROM ${run}judged WHERE len(reasons) = 0 AND NOT superseded
),
${run}quarantine AS (
    SELECT dataset, record_key, reasons, sent::MAP(VARCHAR, VARCHAR) AS source_record, source_file
    FROM ${run}judged
    WHERE len(reasons) > 0 AND NOT superseded
)
