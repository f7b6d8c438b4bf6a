-- uses: checked_rows
-- uses: silver_tables
-- uses: sales_marts
SELECT customer_id, first_name, last_name, country
FROM silver_customers ANTI JOIN qualifying_orders USING (customer_id)
ORDER BY customer_id
