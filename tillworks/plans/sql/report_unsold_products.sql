-- uses: checked_rows
-- uses: silver_tables
-- uses: sales_marts
SELECT product_id, product_name, category, is_active
FROM silver_products ANTI JOIN sales_lines USING (product_id)
ORDER BY product_id
