-- uses: datasets
-- uses: checked_rows
-- uses: delivered_values
WITH repeated AS (
    SELECT dataset, record_key, count(*) AS row_count, count(DISTINCT sent) AS distinct_rows
    FROM delivered_rows
    GROUP BY ALL
    HAVING count(*) > 1
),
differing AS (
    SELECT dataset, record_key, column_name, position
    FROM delivered_values
    GROUP BY ALL
    HAVING count(DISTINCT [value]) > 1
)
SELECT repeated.*, coalesce(string_agg(column_name, ',' ORDER BY position), '') AS differing_columns
FROM repeated
LEFT JOIN differing ON differing.dataset = repeated.dataset AND differing.record_key IS NOT DISTINCT FROM repeated.record_key
GROUP BY ALL
