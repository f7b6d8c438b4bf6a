-- uses: datasets
-- uses: checked_rows
-- uses: delivered_values
-- uses: silver_tables
SELECT dataset, source_file, row_count,
    row_count - count(reasons) AS collapsed,
    count(*) FILTER (judged.superseded) AS superseded,
    count(*) FILTER (NOT judged.superseded AND len(reasons) > 0) AS quarantined,
    count(*) FILTER (NOT judged.superseded AND len(reasons) = 0) AS accepted,
    quarantined / row_count AS reject_rate
FROM (SELECT dataset, source_file, count(*) AS row_count FROM delivered_rows GROUP BY ALL)
LEFT JOIN judged USING (dataset, source_file)
GROUP BY dataset, source_file, row_count
