-- uses: checked_rows
-- uses: silver_tables
SELECT dataset, entry.reason, entry."column" AS column_name, count(*) AS row_count,
    count(*) FILTER (len(reasons) = 1) AS only_reason_rows
FROM (SELECT dataset, reasons, unnest(reasons) AS entry FROM quarantine)
GROUP BY ALL
