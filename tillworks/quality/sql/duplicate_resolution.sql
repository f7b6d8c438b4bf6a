-- uses: datasets
-- uses: checked_rows
-- uses: delivered_values
-- uses: silver_tables
SELECT dataset, record_key, row_count,
    row_count - count(*) AS collapsed,
    count(*) FILTER (judged.superseded) AS superseded,
    count(*) FILTER (reasons[1].reason = 'conflicting_duplicate') AS conflicting,
    if(conflicting = 0, min(source_file) FILTER (NOT judged.superseded), NULL) AS winning_file
FROM (SELECT dataset, trim(record_key, ' ') AS record_key, count(*) AS row_count FROM delivered_rows GROUP BY 1, 2)
JOIN judged USING (dataset, record_key)
WHERE row_count > 1
GROUP BY dataset, record_key, row_count
