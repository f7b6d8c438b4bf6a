-- uses: checked_rows
-- uses: silver_tables
-- uses: sales_marts
SELECT order_id, item_count AS kept_items, revenue, count(*) AS lost_rows,
    count(*) FILTER (quantity > 0 AND unit_price > 0) AS priced_rows,
    coalesce(sum(quantity::DECIMAL(20, 0) * unit_price) FILTER (quantity > 0 AND unit_price > 0), 0)::DECIMAL(28, 2)
        AS lost_value
FROM order_totals JOIN judged_items USING (order_id)
WHERE len(reasons) > 0
GROUP BY ALL
