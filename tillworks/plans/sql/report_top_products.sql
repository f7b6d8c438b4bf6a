-- uses: checked_rows
-- uses: silver_tables
-- uses: sales_marts
SELECT row_number() OVER (ORDER BY revenue DESC, product_id) AS revenue_rank,
    product_id, product_name, category, units, order_count, revenue
FROM product_sales SEMI JOIN sales_lines USING (product_id)
ORDER BY revenue_rank
