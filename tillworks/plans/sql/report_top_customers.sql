-- uses: checked_rows
-- uses: silver_tables
-- uses: sales_marts
SELECT row_number() OVER (ORDER BY revenue DESC, customer_id) AS revenue_rank, * EXCLUDE (email, first_order_date)
FROM customer_summary SEMI JOIN qualifying_orders USING (customer_id)
ORDER BY revenue_rank
