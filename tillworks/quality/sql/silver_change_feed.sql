-- uses: checked_rows
-- uses: silver_tables
-- uses: amended_extract
-- uses: checked_rows run=new_ source=amended
-- uses: silver_tables run=new_
WITH compared(dataset, old_key, new_key, differing) AS (
    SELECT 'customers', was.customer_id, now.customer_id,
        concat_ws(',',
            if(was.first_name IS DISTINCT FROM now.first_name, 'first_name', NULL),
            if(was.last_name IS DISTINCT FROM now.last_name, 'last_name', NULL),
            if(was.email IS DISTINCT FROM now.email, 'email', NULL),
            if(was.city IS DISTINCT FROM now.city, 'city', NULL),
            if(was.country IS DISTINCT FROM now.country, 'country', NULL),
            if(was.signup_date IS DISTINCT FROM now.signup_date, 'signup_date', NULL),
            if(was.updated_at IS DISTINCT FROM now.updated_at, 'updated_at', NULL))
    FROM silver_customers AS was FULL JOIN new_silver_customers AS now USING (customer_id)
    UNION ALL
    SELECT 'products', was.product_id, now.product_id,
        concat_ws(',',
            if(was.product_name IS DISTINCT FROM now.product_name, 'product_name', NULL),
            if(was.category IS DISTINCT FROM now.category, 'category', NULL),
            if(was.unit_price IS DISTINCT FROM now.unit_price, 'unit_price', NULL),
            if(was.is_active IS DISTINCT FROM now.is_active, 'is_active', NULL))
    FROM silver_products AS was FULL JOIN new_silver_products AS now USING (product_id)
    UNION ALL
    SELECT 'orders', was.order_id, now.order_id,
        concat_ws(',',
            if(was.customer_id IS DISTINCT FROM now.customer_id, 'customer_id', NULL),
            if(was.order_date IS DISTINCT FROM now.order_date, 'order_date', NULL),
            if(was.status IS DISTINCT FROM now.status, 'status', NULL),
            if(was.channel IS DISTINCT FROM now.channel, 'channel', NULL))
    FROM silver_orders AS was FULL JOIN new_silver_orders AS now USING (order_id)
    UNION ALL
    SELECT 'order_items', was.order_item_id, now.order_item_id,
        concat_ws(',',
            if(was.order_id IS DISTINCT FROM now.order_id, 'order_id', NULL),
            if(was.product_id IS DISTINCT FROM now.product_id, 'product_id', NULL),
            if(was.quantity IS DISTINCT FROM now.quantity, 'quantity', NULL),
            if(was.unit_price IS DISTINCT FROM now.unit_price, 'unit_price', NULL))
    FROM silver_order_items AS was FULL JOIN new_silver_order_items AS now USING (order_item_id)
)
SELECT dataset, coalesce(old_key, new_key) AS record_key,
    CASE WHEN old_key IS NULL THEN 'inserted' WHEN new_key IS NULL THEN 'deleted' ELSE 'updated' END AS row_change,
    if(old_key = new_key, differing, NULL) AS changed_columns
FROM compared
WHERE differing != ''
