-- uses: datasets
-- uses: checked_rows
-- uses: delivered_values
WITH arrivals AS (
    SELECT timezone('UTC', received_at)::DATE AS received_on, dataset, count(*) AS arrived FROM delivered_rows GROUP BY ALL
),
days AS (
    SELECT DISTINCT received_on + 7 * unnest(range(8))::INTEGER AS received_on, dataset FROM arrivals
),
compared AS (
    SELECT day.received_on, day.dataset,
        max(coalesce(arrived, 0)) FILTER (weeks = 0) AS row_count,
        median(coalesce(arrived, 0)) FILTER (weeks > 0)::BIGINT AS baseline
    FROM (SELECT *, unnest(range(8))::INTEGER AS weeks FROM days) AS day
    LEFT JOIN arrivals ON arrivals.dataset = day.dataset AND arrivals.received_on = day.received_on - 7 * weeks
    GROUP BY ALL
)
SELECT *,
    CASE WHEN baseline = 0 THEN 'unknown' WHEN row_count >= 2 * baseline THEN 'high'
         WHEN row_count <= baseline / 2 THEN 'low' ELSE 'normal' END AS verdict
FROM compared
WHERE received_on <= (SELECT max(received_on) FROM arrivals) AND row_count + baseline > 0
