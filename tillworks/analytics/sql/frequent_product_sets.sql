-- uses: checked_rows
-- uses: silver_tables
-- uses: sales_marts
-- uses: baskets
WITH twos AS (
    SELECT order_id, [one.product_id, other.product_id] AS product_ids
    FROM baskets AS one JOIN baskets AS other USING (order_id)
    WHERE one.product_id < other.product_id
    QUALIFY count(*) OVER (PARTITION BY one.product_id, other.product_id) >= 10
),
threes AS (
    SELECT order_id, list_append(twos.product_ids, product_id) AS product_ids
    FROM twos JOIN baskets USING (order_id)
    WHERE twos.product_ids[-1] < product_id
    QUALIFY count(*) OVER (PARTITION BY twos.product_ids, product_id) >= 10
),
fours AS (
    SELECT order_id, list_append(threes.product_ids, product_id) AS product_ids
    FROM threes JOIN baskets USING (order_id)
    WHERE threes.product_ids[-1] < product_id
    QUALIFY count(*) OVER (PARTITION BY threes.product_ids, product_id) >= 10
)
SELECT product_ids, len(product_ids)::INTEGER AS set_size, count(*) AS order_count
FROM (FROM threes UNION ALL FROM fours)
GROUP BY product_ids
