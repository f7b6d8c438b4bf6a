-- uses: datasets
-- uses: archived_lines
WITH runs AS (
    SELECT delivery_id, dataset,
        (SELECT max(sound.delivery_id) FROM sound_deliveries AS sound WHERE sound.delivery_id <= folders.delivery_id) AS held
    FROM folders
)
SELECT runs.delivery_id, runs.dataset, held IS NOT DISTINCT FROM runs.delivery_id AS accepted,
    'delivery-' || held AS table_run_id, records AS table_rows
FROM runs LEFT JOIN folders ON folders.delivery_id = held AND folders.dataset = runs.dataset
