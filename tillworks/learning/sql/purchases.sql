-- uses: checked_rows
-- uses: silver_tables
-- uses: sales_marts
SELECT DISTINCT customer_id, product_id, order_date FROM sales_lines
