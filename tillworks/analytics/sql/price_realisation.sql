-- uses: checked_rows
-- uses: silver_tables
-- uses: sales_marts
SELECT product_id, list_price,
    min(unit_price) AS min_price, min(unit_price) FILTER (covers_half) AS median_price, max(unit_price) AS max_price,
    sum(quantity)::BIGINT AS units,
    coalesce(sum(quantity) FILTER (unit_price < list_price), 0)::BIGINT AS discounted_units,
    sum(revenue)::DECIMAL(18, 2) AS revenue,
    sum(quantity::DECIMAL(20, 0) * (list_price - unit_price))::DECIMAL(28, 2) AS revenue_gap
FROM (
    SELECT *,
        2 * sum(quantity) OVER (PARTITION BY product_id ORDER BY unit_price) >= sum(quantity) OVER (PARTITION BY product_id)
            AS covers_half
    FROM sales_lines
)
GROUP BY product_id, list_price
