-- uses: datasets
-- uses: checked_rows
-- uses: delivered_values
SELECT dataset, column_name, column_name NOT IN ('city', 'country') AS is_required,
    count(row_id) FILTER (coalesce(trim(value, ' '), '') = '') AS empty_rows,
    count(row_id) FILTER (fault = 'malformed_value') AS malformed_rows,
    count(row_id) FILTER (fault = 'invalid_value') AS invalid_rows,
    count(row_id) FILTER (trim(value, ' ') != '' AND fault IS NULL) AS valid_rows,
    count(fault) = 0 AS passes
FROM (SELECT dataset, unnest(data_columns) AS column_name FROM datasets)
LEFT JOIN delivered_values USING (dataset, column_name)
GROUP BY dataset, column_name
