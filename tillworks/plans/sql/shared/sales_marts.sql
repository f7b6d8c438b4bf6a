-- Qualifying orders, their lines and totals, and the three marts. Averages are taken in whole cents, half going up.
-- defaults: run=
${run}qualifying_orders AS (
    FROM ${run}silver_orders WHERE status IN ('completed', 'shipped')
),
${run}sales_lines AS (
    SELECT item.*, customer_id, order_date, channel, category, product.unit_price AS list_price,
        quantity::DECIMAL(20, 0) * item.unit_price AS revenue
    FROM ${run}silver_order_items AS item
    JOIN ${run}qualifying_orders USING (order_id)
    JOIN ${run}silver_products AS product USING (product_id)
),
${run}order_totals AS (
    SELECT order_id, sale.customer_id, sale.order_date, sale.channel,
        count(order_item_id) AS item_count,
        coalesce(sum(quantity), 0)::BIGINT AS units,
        coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS revenue
    FROM ${run}qualifying_orders AS sale LEFT JOIN ${run}sales_lines USING (order_id)
    GROUP BY ALL
),
${run}daily_sales AS (
    SELECT order_date, channel, count(*) AS order_count, sum(units)::BIGINT AS units,
        sum(revenue)::DECIMAL(18, 2) AS revenue,
        (((sum(revenue) * 200)::HUGEINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(18, 2) AS avg_order_value
    FROM ${run}order_totals
    GROUP BY order_date, channel
),
${run}product_sales AS (
    SELECT product_id, product_name, product.category, is_active,
        count(DISTINCT order_id) AS order_count,
        coalesce(sum(quantity), 0)::BIGINT AS units,
        coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS revenue
    FROM ${run}silver_products AS product LEFT JOIN ${run}sales_lines USING (product_id)
    GROUP BY ALL
),
${run}customer_summary AS (
    SELECT customer_id, first_name, last_name, email, country,
        count(order_id) AS order_count,
        coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS revenue,
        (((sum(revenue) * 200)::HUGEINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(18, 2) AS avg_order_value,
        min(order_date) AS first_order_date,
        max(order_date) AS last_order_date
    FROM ${run}silver_customers LEFT JOIN ${run}order_totals USING (customer_id)
    GROUP BY customer_id, first_name, last_name, email, country
)
