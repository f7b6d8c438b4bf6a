-- uses: checked_rows
-- uses: silver_tables
-- uses: sales_marts
SELECT date_trunc('month', order_date)::DATE AS month, channel, count(*) AS order_count,
    count(DISTINCT customer_id) AS active_customers
FROM qualifying_orders
GROUP BY CUBE (month, channel)
HAVING count(*) > 0
