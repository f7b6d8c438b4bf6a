-- uses: datasets
-- uses: checked_rows
-- uses: delivered_values
WITH unlisted AS (
    SELECT *, count(*) OVER (PARTITION BY dataset, record_key) AS rows_of_key
    FROM delivered_rows AS delivered
    WHERE NOT EXISTS (FROM known_issues WHERE dataset = delivered.dataset AND row_key = delivered.record_key)
        AND NOT (coalesce(record_key, '') = '' AND dataset IN (SELECT dataset FROM known_issues WHERE row_key IS NULL))
),
bad_amounts AS (
    SELECT row_id FROM delivered_values WHERE column_name IN ('quantity', 'unit_price') AND fault IS NOT NULL
),
broken AS (
    SELECT child.row_id
    FROM delivered_values AS child
    JOIN foreign_keys USING (dataset, column_name)
    ANTI JOIN (FROM delivered_rows WHERE record_key != '') AS target ON target.dataset = parent AND target.record_key = value
)
SELECT dataset,
    count(row_id) AS unlisted_rows,
    count(row_id) FILTER (coalesce(record_key, '') = '') AS empty_keys,
    count(row_id) FILTER (record_key != '' AND rows_of_key > 1) AS repeated_keys,
    count(row_id) FILTER (row_id IN (FROM bad_amounts)) AS bad_amounts,
    count(row_id) FILTER (row_id IN (FROM broken)) AS broken_references
FROM datasets LEFT JOIN unlisted USING (dataset)
GROUP BY dataset
