-- uses: checked_rows
-- uses: silver_tables
-- uses: amended_extract
-- uses: checked_rows run=new_ source=amended
-- uses: silver_tables run=new_
SELECT was.status AS status_before, now.status AS status_after, count(*) AS order_count
FROM silver_orders AS was FULL JOIN new_silver_orders AS now USING (order_id)
GROUP BY ALL
