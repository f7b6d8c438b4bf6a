-- uses: checked_rows
-- uses: silver_tables
-- uses: sales_marts
WITH monthly AS (
    SELECT date_trunc('month', order_date)::DATE AS month, category, product_id,
        sum(quantity)::BIGINT AS units, sum(revenue)::DECIMAL(28, 2) AS revenue
    FROM sales_lines
    GROUP BY ALL
)
SELECT month, category,
    row_number() OVER (PARTITION BY month, category ORDER BY revenue DESC, product_id)::INTEGER AS revenue_rank,
    product_id, units, revenue, revenue::DOUBLE / sum(revenue) OVER (PARTITION BY month, category) AS category_share
FROM monthly
QUALIFY revenue_rank <= 5
