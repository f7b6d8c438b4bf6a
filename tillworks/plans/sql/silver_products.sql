-- uses: checked_rows
-- uses: silver_tables
FROM silver_products
