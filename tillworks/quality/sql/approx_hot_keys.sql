-- uses: datasets
-- uses: checked_rows
-- uses: delivered_values
SELECT dataset, column_name, trim(value, ' ') AS key_value, count(*) AS estimated_rows,
    sum(count(*)) OVER (PARTITION BY dataset, column_name)::BIGINT AS total_rows
FROM delivered_values JOIN foreign_keys USING (dataset, column_name)
WHERE trim(value, ' ') != ''
GROUP BY dataset, column_name, key_value
QUALIFY estimated_rows * 100 >= total_rows
