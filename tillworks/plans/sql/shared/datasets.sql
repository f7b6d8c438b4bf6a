-- The datasets and their columns in the order of the files.
datasets(dataset, data_columns) AS (
    VALUES
        ('customers', ['customer_id', 'first_name', 'last_name', 'email', 'city', 'country', 'signup_date', 'updated_at']),
        ('products', ['product_id', 'product_name', 'category', 'unit_price', 'is_active']),
        ('orders', ['order_id', 'customer_id', 'order_date', 'status', 'channel']),
        ('order_items', ['order_item_id', 'order_id', 'product_id', 'quantity', 'unit_price'])
)
