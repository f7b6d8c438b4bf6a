-- uses: checked_rows
-- uses: silver_tables
-- uses: sales_marts
SELECT customer_id, DATE '2026-07-01' - max(order_date) AS recency_days, count(*) AS order_count, sum(revenue) AS revenue
FROM order_totals
WHERE order_date < DATE '2026-07-01'
GROUP BY customer_id
