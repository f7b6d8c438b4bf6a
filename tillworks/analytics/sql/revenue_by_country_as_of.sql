-- uses: checked_rows
-- uses: silver_tables
-- uses: sales_marts
WITH placed AS (
    SELECT customer_id, order_date, revenue, country
    FROM order_totals JOIN customer_rows USING (customer_id)
    WHERE len(faults) = 0
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY if(updated_at::DATE <= order_date, updated_at, NULL) DESC NULLS LAST, updated_at, country NULLS LAST
    ) = 1
)
SELECT date_trunc('month', order_date)::DATE AS month, placed.country, count(*) AS order_count,
    sum(revenue)::DECIMAL(28, 2) AS revenue, count(*) FILTER (placed.country IS DISTINCT FROM now.country) AS moved_orders
FROM placed JOIN silver_customers AS now USING (customer_id)
GROUP BY month, placed.country
