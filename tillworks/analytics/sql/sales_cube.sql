-- uses: checked_rows
-- uses: silver_tables
-- uses: sales_marts
SELECT
    concat_ws(',',
        if(grouping(country) = 0, 'country', NULL),
        if(grouping(category) = 0, 'category', NULL),
        if(grouping(channel) = 0, 'channel', NULL)) AS grouped_by,
    country, category, channel,
    count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units, sum(revenue)::DECIMAL(28, 2) AS revenue
FROM sales_lines JOIN silver_customers USING (customer_id)
GROUP BY CUBE (country, category, channel)
HAVING count(*) > 0
