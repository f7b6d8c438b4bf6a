-- uses: checked_rows
-- uses: silver_tables
-- uses: sales_marts
SELECT customer_id, NOT bool_or(order_date BETWEEN DATE '2026-04-01' AND DATE '2026-06-29') AS churned
FROM qualifying_orders
GROUP BY customer_id
HAVING min(order_date) < DATE '2026-04-01'
