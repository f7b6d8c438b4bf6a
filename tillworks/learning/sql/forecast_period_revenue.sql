-- uses: checked_rows
-- uses: silver_tables
-- uses: sales_marts
SELECT order_date, channel, coalesce(revenue, 0) AS actual_revenue
FROM (
    SELECT DATE '2026-05-01' + unnest(range(28))::INTEGER AS order_date, channel
    FROM (SELECT DISTINCT channel FROM daily_sales WHERE order_date < DATE '2026-05-01')
)
LEFT JOIN daily_sales USING (order_date, channel)
