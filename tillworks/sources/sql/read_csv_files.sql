-- uses: datasets
-- uses: archived_lines
SELECT delivery_id, file_name, fields[1] AS customer_id, fields[2] AS first_name, fields[3] AS last_name,
    fields[4] AS email, fields[5] AS city, fields[6] AS country, fields[7] AS signup_date, fields[8] AS updated_at
FROM parsed_lines JOIN folders USING (delivery_id, dataset)
WHERE dataset = 'customers' AND is_readable AND NOT is_header
