-- uses: checked_rows
SELECT order_date, channel,
    count(DISTINCT order_id) FILTER (timezone('UTC', received_at)::DATE <= order_date + 3) AS on_time_orders,
    count(DISTINCT order_id) - on_time_orders AS late_orders
FROM order_rows
WHERE len(faults) = 0
GROUP BY order_date, channel
