-- uses: checked_rows
-- uses: silver_tables
-- uses: sales_marts
-- uses: baskets
SELECT product_a, product_b, pair_orders, a.order_count AS orders_a, b.order_count AS orders_b,
    pair_orders / orders_a AS confidence_ab, pair_orders / orders_b AS confidence_ba,
    pair_orders * (SELECT count(DISTINCT order_id) FROM baskets) / (orders_a * orders_b) AS lift
FROM shared_baskets
JOIN product_sales AS a ON a.product_id = product_a
JOIN product_sales AS b ON b.product_id = product_b
WHERE product_a < product_b AND pair_orders >= 5
