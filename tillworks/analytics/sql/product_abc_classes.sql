-- uses: checked_rows
-- uses: silver_tables
-- uses: sales_marts
SELECT *,
    CASE WHEN cumulative_revenue - revenue < 0.80 * max(cumulative_revenue) OVER () THEN 'A'
         WHEN cumulative_revenue - revenue < 0.95 * max(cumulative_revenue) OVER () THEN 'B'
         ELSE 'C' END AS abc_class
FROM (
    SELECT product_id, revenue, sum(revenue) OVER (ORDER BY revenue DESC, product_id)::DECIMAL(28, 2) AS cumulative_revenue
    FROM product_sales
)
