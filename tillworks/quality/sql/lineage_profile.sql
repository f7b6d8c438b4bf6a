-- uses: update_lineage
SELECT dataset, batch_id, count(*) AS row_count,
    count(DISTINCT run_id) AS run_ids, count(DISTINCT received_at) AS load_times, count(DISTINCT source_file) AS source_files,
    min(run_id) AS min_run_id, max(run_id) AS max_run_id,
    count(DISTINCT (run_id, received_at)) = 1 AS is_uniform
FROM update_lineage
GROUP BY dataset, batch_id
