-- uses: checked_rows
-- uses: silver_tables
-- uses: sales_marts
-- uses: amended_extract
-- uses: checked_rows run=new_ source=amended
-- uses: silver_tables run=new_
-- uses: sales_marts run=new_
SELECT order_date, channel,
    coalesce(was.order_count, 0) AS orders_before, coalesce(now.order_count, 0) AS orders_after,
    coalesce(was.units, 0) AS units_before, coalesce(now.units, 0) AS units_after,
    coalesce(was.revenue, 0)::DECIMAL(18, 2) AS revenue_before, coalesce(now.revenue, 0)::DECIMAL(18, 2) AS revenue_after,
    (revenue_after - revenue_before)::DECIMAL(18, 2) AS revenue_change
FROM daily_sales AS was FULL JOIN new_daily_sales AS now USING (order_date, channel)
WHERE (orders_before, units_before, revenue_before) != (orders_after, units_after, revenue_after)
