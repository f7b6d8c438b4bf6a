-- uses: checked_rows
-- uses: silver_tables
-- uses: sales_marts
WITH of_marts(mart, measure, total) AS (
    SELECT 'daily_sales', 'revenue', sum(revenue) FROM daily_sales
    UNION ALL SELECT 'product_sales', 'revenue', sum(revenue) FROM product_sales
    UNION ALL SELECT 'customer_summary', 'revenue', sum(revenue) FROM customer_summary
    UNION ALL SELECT 'daily_sales', 'units', sum(units)::BIGINT FROM daily_sales
    UNION ALL SELECT 'product_sales', 'units', sum(units)::BIGINT FROM product_sales
    UNION ALL SELECT 'daily_sales', 'order_count', sum(order_count)::BIGINT FROM daily_sales
    UNION ALL SELECT 'customer_summary', 'order_count', sum(order_count)::BIGINT FROM customer_summary
),
of_silver(measure, total) AS (
    SELECT 'revenue', sum(revenue) FROM sales_lines
    UNION ALL SELECT 'units', sum(quantity)::BIGINT FROM sales_lines
    UNION ALL SELECT 'order_count', count(*) FROM qualifying_orders
)
SELECT mart, measure,
    coalesce(of_marts.total, 0)::DECIMAL(28, 2) AS mart_total,
    coalesce(of_silver.total, 0)::DECIMAL(28, 2) AS silver_total,
    (mart_total - silver_total)::DECIMAL(28, 2) AS difference,
    mart_total = silver_total AS agrees
FROM of_marts JOIN of_silver USING (measure)
