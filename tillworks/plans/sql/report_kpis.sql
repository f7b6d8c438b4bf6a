-- uses: checked_rows
-- uses: silver_tables
-- uses: sales_marts
SELECT coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS total_revenue,
    count(*) AS qualifying_orders,
    coalesce(sum(units), 0)::BIGINT AS units,
    (((sum(revenue) * 200)::HUGEINT + count(*)) // nullif(2 * count(*), 0) * 0.01)::DECIMAL(18, 2) AS avg_order_value,
    count(DISTINCT customer_id) AS active_customers
FROM order_totals
