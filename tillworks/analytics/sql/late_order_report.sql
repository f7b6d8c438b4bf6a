-- uses: checked_rows
-- uses: silver_tables
WITH delays AS (
    SELECT sale.channel, (timezone('UTC', min(received_at))::DATE - sale.order_date)::INTEGER AS delay_days
    FROM silver_orders AS sale JOIN order_rows USING (order_id)
    GROUP BY order_id, sale.channel, sale.order_date
)
SELECT channel, delay_days, count(*) AS order_count, arrived_share
FROM (SELECT *, cume_dist() OVER (PARTITION BY channel ORDER BY delay_days) AS arrived_share FROM delays)
GROUP BY ALL
