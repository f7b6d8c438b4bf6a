-- uses: checked_rows
-- uses: silver_tables
SELECT dataset, reason, record_key, count(*) OVER (PARTITION BY dataset, reason) AS stratum_size
FROM (SELECT DISTINCT dataset, record_key, unnest(reasons).reason AS reason FROM quarantine WHERE record_key IS NOT NULL)
