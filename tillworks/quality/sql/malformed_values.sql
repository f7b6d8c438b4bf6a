-- uses: datasets
-- uses: checked_rows
-- uses: delivered_values
SELECT dataset, column_name, trim(value, ' ') AS bad_value, count(*) AS row_count,
    timezone('UTC', min(received_at)) AS first_received_at
FROM delivered_values
WHERE fault = 'malformed_value'
GROUP BY ALL
