-- uses: datasets
-- uses: archived_lines
WITH steps AS (
    SELECT delivery_id AS later, lag(delivery_id) OVER (ORDER BY delivery_id) AS earlier
    FROM sound_deliveries
    QUALIFY earlier IS NOT NULL
),
counts AS (
    SELECT later, earlier, dataset,
        count(*) FILTER (delivery_id = earlier) AS was, count(*) FILTER (delivery_id = later) AS now
    FROM steps JOIN parsed_lines ON delivery_id IN (earlier, later)
    WHERE NOT is_header
    GROUP BY later, earlier, dataset, fields
)
SELECT later AS delivery_id, dataset, earlier AS previous_delivery_id,
    sum(least(was, now))::BIGINT AS kept_rows,
    sum(now - least(was, now))::BIGINT AS added_rows,
    sum(was - least(was, now))::BIGINT AS removed_rows,
    bool_and(was = now) AS same_rows
FROM counts
GROUP BY ALL
