-- uses: checked_rows
-- uses: silver_tables
-- uses: sales_marts
WITH buyers AS (
    SELECT customer_id, (DATE '2026-07-01' - max(order_date))::INTEGER AS recency_days, count(*) AS order_count,
        sum(revenue)::DECIMAL(18, 2) AS revenue
    FROM order_totals
    WHERE order_date < DATE '2026-07-01'
    GROUP BY customer_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM buyers
