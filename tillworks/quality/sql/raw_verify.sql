-- uses: datasets
-- uses: archived_lines
WITH announced AS (
    SELECT delivery_id, dataset, data_columns, sum(expected_rows)::BIGINT AS expected_rows
    FROM control_totals JOIN datasets USING (dataset)
    GROUP BY ALL
),
filled AS (
    SELECT delivery_id, dataset, list(DISTINCT name) AS filled_columns
    FROM (SELECT *, unnest(data_columns) AS name, unnest(fields) AS value FROM parsed_lines WHERE NOT is_header)
    WHERE value IS NOT NULL
    GROUP BY ALL
),
found AS (
    SELECT *, list_filter(data_columns, lambda name: NOT list_contains(coalesce(filled_columns, []), name)) AS unfilled
    FROM announced LEFT JOIN folders USING (delivery_id, dataset) LEFT JOIN filled USING (delivery_id, dataset)
)
SELECT delivery_id, dataset,
    CASE WHEN has_files IS NOT TRUE THEN 'MISSING'
         WHEN NOT is_readable THEN 'READ_ERROR'
         WHEN len(unfilled) > 0 THEN 'COLUMN_MISMATCH'
         WHEN records != expected_rows THEN 'COUNT_MISMATCH'
         ELSE 'OK' END AS status,
    expected_rows,
    if(has_files AND is_readable, records, NULL) AS actual_rows,
    if(has_files AND is_readable, coalesce(array_to_string(unfilled, ','), ''), NULL) AS empty_columns
FROM found
