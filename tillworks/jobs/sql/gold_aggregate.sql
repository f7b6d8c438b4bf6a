-- uses: checked_rows
-- uses: silver_tables
-- uses: sales_marts
SELECT mart, row_count, order_count::BIGINT AS order_count, units::BIGINT AS units, revenue::DECIMAL(28, 2) AS revenue
FROM (
    SELECT 'daily_sales', count(*), sum(order_count), sum(units), sum(revenue) FROM daily_sales
    UNION ALL SELECT 'product_sales', count(*), NULL, sum(units), sum(revenue) FROM product_sales
    UNION ALL SELECT 'customer_summary', count(*), sum(order_count), NULL, sum(revenue) FROM customer_summary
) AS totals(mart, row_count, order_count, units, revenue)
