-- uses: checked_rows
-- uses: silver_tables
-- uses: sales_marts
SELECT category, count(*) AS item_count,
    if(count(DISTINCT price_ratio) > 1, regr_slope(ln(quantity), ln(price_ratio)), NULL) AS elasticity,
    if(count(DISTINCT price_ratio) > 1, regr_intercept(ln(quantity), ln(price_ratio)), NULL) AS intercept
FROM (SELECT *, (unit_price * 100)::BIGINT / (list_price * 100)::BIGINT AS price_ratio FROM sales_lines)
GROUP BY category
