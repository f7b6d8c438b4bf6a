-- uses: checked_rows
SELECT timezone('UTC', received_at)::DATE - days_back::INTEGER AS window_start, count(*) AS row_count,
    count(*) FILTER (len(faults) > 0) AS bad_rows, bad_rows / row_count AS bad_share
FROM (SELECT received_at, faults, unnest(range(7)) AS days_back FROM item_rows)
GROUP BY window_start
