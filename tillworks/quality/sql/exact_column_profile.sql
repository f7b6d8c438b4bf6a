-- uses: datasets
-- uses: checked_rows
-- uses: delivered_values
SELECT dataset, column_name, count(row_id) AS row_count, count(value) AS filled_rows,
    max(length(value))::INTEGER AS max_length, count(DISTINCT value) AS distinct_values
FROM (SELECT dataset, unnest(data_columns) AS column_name FROM datasets)
LEFT JOIN delivered_values USING (dataset, column_name)
GROUP BY ALL
