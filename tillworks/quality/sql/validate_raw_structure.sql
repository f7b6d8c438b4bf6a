-- uses: datasets
-- uses: archived_lines
SELECT delivery_id, dataset,
    CASE WHEN NOT has_files THEN 'no_files'
         WHEN wrong_headers > 0 THEN 'wrong_header'
         WHEN bad_lines > 0 THEN 'bad_records'
         ELSE 'no_records' END AS problem,
    records, bad_lines
FROM folders
WHERE bad_lines > 0 OR records = 0
