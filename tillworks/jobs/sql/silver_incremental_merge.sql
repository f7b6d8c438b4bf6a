-- uses: amended_extract
-- uses: checked_rows run=new_ source=amended
-- uses: silver_tables run=new_
SELECT item.*, status, customer_id, updated_at AS customer_updated_at, product.unit_price AS list_price
FROM new_silver_order_items AS item
JOIN new_silver_orders USING (order_id)
JOIN new_silver_customers USING (customer_id)
JOIN new_silver_products AS product USING (product_id)
