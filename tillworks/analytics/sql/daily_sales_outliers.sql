-- uses: checked_rows
-- uses: silver_tables
-- uses: sales_marts
WITH calendar AS (
    SELECT channel, unnest(generate_series(min(order_date) - 49, DATE '2026-06-30', INTERVAL 1 DAY))::DATE AS order_date
    FROM daily_sales
    GROUP BY channel
),
days AS (
    SELECT order_date, channel, coalesce(daily_sales.order_count, 0) AS order_count,
        median(coalesce(daily_sales.order_count, 0)) OVER (
            PARTITION BY channel, weekday(order_date) ORDER BY order_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
        )::BIGINT AS baseline
    FROM calendar LEFT JOIN daily_sales USING (order_date, channel)
)
SELECT *,
    CASE WHEN baseline = 0 THEN 'unknown' WHEN order_count >= baseline * 2 THEN 'high'
         WHEN order_count <= baseline * 0.5 THEN 'low' ELSE 'normal' END AS verdict
FROM days
WHERE order_count > 0 OR baseline > 0
