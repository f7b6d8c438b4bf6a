-- The different products of each qualifying order, and the number of orders that any two products share.
baskets AS (
    SELECT DISTINCT order_id, product_id FROM sales_lines
),
shared_baskets AS (
    SELECT one.product_id AS product_a, other.product_id AS product_b, count(*) AS pair_orders
    FROM baskets AS one JOIN baskets AS other USING (order_id)
    WHERE one.product_id != other.product_id
    GROUP BY ALL
)
