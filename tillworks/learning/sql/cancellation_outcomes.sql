-- uses: checked_rows
-- uses: silver_tables
SELECT order_id, status = 'cancelled' AS was_cancelled FROM silver_orders WHERE order_date >= DATE '2026-04-01'
