-- The rows and revenue of the twelve tables of a full refresh.
-- defaults: run= source=raw
${run}published_tables(layer, table_name, row_count, revenue) AS (
    SELECT 'bronze', 'customers', count(*), NULL FROM ${source}_customers
    UNION ALL SELECT 'bronze', 'products', count(*), NULL FROM ${source}_products
    UNION ALL SELECT 'bronze', 'orders', count(*), NULL FROM ${source}_orders
    UNION ALL SELECT 'bronze', 'order_items', count(*), NULL FROM ${source}_order_items
    UNION ALL SELECT 'silver', 'customers', count(*), NULL FROM ${run}silver_customers
    UNION ALL SELECT 'silver', 'products', count(*), NULL FROM ${run}silver_products
    UNION ALL SELECT 'silver', 'orders', count(*), NULL FROM ${run}silver_orders
    UNION ALL SELECT 'silver', 'order_items', count(*), NULL FROM ${run}silver_order_items
    UNION ALL SELECT 'silver', 'quarantine', count(*), NULL FROM ${run}quarantine
    UNION ALL SELECT 'gold', 'daily_sales', count(*), coalesce(sum(revenue), 0) FROM ${run}daily_sales
    UNION ALL SELECT 'gold', 'product_sales', count(*), coalesce(sum(revenue), 0) FROM ${run}product_sales
    UNION ALL SELECT 'gold', 'customer_summary', count(*), coalesce(sum(revenue), 0) FROM ${run}customer_summary
)
