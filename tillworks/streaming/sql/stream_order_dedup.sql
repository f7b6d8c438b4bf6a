-- uses: checked_rows
SELECT DISTINCT text.* FROM order_rows
