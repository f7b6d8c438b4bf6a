-- uses: checked_rows
-- uses: silver_tables
-- uses: updates_alone
-- uses: checked_rows run=new_ source=sent
-- uses: silver_tables run=new_
SELECT * EXCLUDE (is_new),
    CASE WHEN NOT is_new THEN 'unchanged' WHEN count(*) OVER (PARTITION BY customer_id) = 1 THEN 'inserted' ELSE 'updated'
    END AS merge_action
FROM (SELECT *, false AS is_new FROM silver_customers UNION ALL SELECT *, true FROM new_silver_customers)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, is_new) = 1
