-- uses: checked_rows
-- uses: silver_tables
SELECT product_id, 'holdout' AS row_kind, category AS actual_category FROM silver_products WHERE product_id LIKE '%0'
UNION
SELECT product_id, 'missing', NULL
FROM product_rows
WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NULL
