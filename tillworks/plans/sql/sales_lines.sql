-- uses: checked_rows
-- uses: silver_tables
-- uses: sales_marts
SELECT order_item_id, order_id, product_id, quantity, unit_price, category, customer_id, order_date, channel,
    revenue::DECIMAL(28, 2) AS revenue
FROM sales_lines
