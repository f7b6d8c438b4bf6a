-- uses: checked_rows
-- uses: silver_tables
-- uses: sales_marts
WITH members AS (
    SELECT customer_id, date_trunc('month', first_order_date)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY date_trunc('month', first_order_date)) AS cohort_size
    FROM customer_summary
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, sum(revenue)::DECIMAL(28, 2) AS revenue,
    count(DISTINCT customer_id) / cohort_size AS retention
FROM order_totals JOIN members USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
