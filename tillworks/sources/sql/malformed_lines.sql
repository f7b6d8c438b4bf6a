-- uses: datasets
-- uses: archived_lines
SELECT delivery_id, dataset, file_name, line_no, problem, line_text FROM parsed_lines WHERE problem IS NOT NULL
