-- uses: checked_rows
-- uses: silver_tables
-- uses: sales_marts
FROM customer_summary
