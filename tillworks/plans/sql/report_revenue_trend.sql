-- uses: checked_rows
-- uses: silver_tables
-- uses: sales_marts
SELECT date_trunc('month', order_date)::DATE AS month, channel,
    sum(revenue)::DECIMAL(28, 2) AS revenue, count(*) AS order_count, sum(units)::BIGINT AS units
FROM order_totals
GROUP BY ALL
ORDER BY ALL
