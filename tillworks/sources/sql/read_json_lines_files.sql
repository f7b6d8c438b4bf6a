-- uses: datasets
-- uses: archived_lines
SELECT delivery_id, file_name, fields[1] AS order_id, fields[2] AS customer_id, fields[3] AS order_date,
    fields[4] AS status, fields[5] AS channel
FROM parsed_lines JOIN folders USING (delivery_id, dataset)
WHERE dataset = 'orders' AND is_readable
