-- uses: update_lineage
WITH batches AS (
    SELECT batch_id, list(DISTINCT run_id) AS runs, list(DISTINCT dataset) AS present FROM update_lineage GROUP BY ALL
)
SELECT batch_id,
    len(runs) AS run_count,
    coalesce(array_to_string(
        list_filter(['customers', 'products', 'orders', 'order_items'], lambda name: NOT list_contains(present, name)), ','
    ), '') AS empty_datasets,
    len(runs) = 1 AND len(present) = 4 AS strict_ok,
    len(runs) = 1 AS allow_empty_ok,
    if(len(runs) = 1, runs[1], NULL) AS run_id
FROM batches
