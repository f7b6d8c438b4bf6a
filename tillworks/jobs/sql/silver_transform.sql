-- uses: datasets
-- uses: checked_rows
-- uses: delivered_values
-- uses: silver_tables
WITH outcomes AS (
    SELECT dataset, superseded AS is_old, if(superseded, NULL, list_transform(reasons, lambda entry: entry.reason)) AS names
    FROM judged
)
SELECT dataset, bronze_rows,
    count(*) FILTER (len(names) = 0) AS silver_rows,
    bronze_rows - count(*) AS collapsed,
    count(*) FILTER (is_old) AS superseded,
    count(*) FILTER (len(names) > 0) AS quarantined,
    count(*) FILTER (list_contains(names, 'null_key')) AS null_key,
    count(*) FILTER (list_contains(names, 'missing_value')) AS missing_value,
    count(*) FILTER (list_contains(names, 'malformed_value')) AS malformed_value,
    count(*) FILTER (list_contains(names, 'invalid_value')) AS invalid_value,
    count(*) FILTER (list_contains(names, 'conflicting_duplicate')) AS conflicting_duplicate,
    count(*) FILTER (list_contains(names, 'orphan_reference')) AS orphan_reference,
    count(*) FILTER (list_contains(names, 'parent_rejected')) AS parent_rejected
FROM outcomes JOIN (SELECT dataset, count(*) AS bronze_rows FROM delivered_rows GROUP BY ALL) USING (dataset)
GROUP BY dataset, bronze_rows
