-- uses: checked_rows
-- uses: silver_tables
-- uses: sales_marts
SELECT report, row_count,
    if(shows_revenue, (SELECT coalesce(sum(revenue), 0) FROM sales_lines), NULL)::DECIMAL(28, 2) AS revenue
FROM (
    SELECT 'kpis', 1, true
    UNION ALL SELECT 'revenue_trend', count(DISTINCT (date_trunc('month', order_date), channel)), true FROM daily_sales
    UNION ALL SELECT 'top_products', count(*), true FROM product_sales WHERE order_count > 0
    UNION ALL SELECT 'unsold_products', count(*), false FROM product_sales WHERE order_count = 0
    UNION ALL SELECT 'top_customers', count(*), true FROM customer_summary WHERE order_count > 0
    UNION ALL SELECT 'inactive_customers', count(*), false FROM customer_summary WHERE order_count = 0
) AS reports(report, row_count, shows_revenue)
