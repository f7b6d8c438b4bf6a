-- uses: datasets
-- uses: checked_rows
-- uses: delivered_values
WITH matches AS (
    SELECT issue_id, row_id, sent FROM known_issues JOIN delivered_rows USING (dataset) WHERE record_key = row_key
    UNION ALL
    SELECT issue_id, row_id, sent FROM known_issues JOIN delivered_rows USING (dataset)
    WHERE row_key IS NULL AND coalesce(record_key, '') = ''
),
parent_keys AS (
    SELECT DISTINCT dataset AS parent, record_key AS value, true AS resolves FROM delivered_rows WHERE record_key != ''
)
SELECT issue_id, count(row_id) AS matched_rows,
    count(position) > 0 AND CASE category
        WHEN 'null_key' THEN count(nullif(value, '')) = 0
        WHEN 'exact_duplicate' THEN count(*) > 1 AND count(DISTINCT sent) = 1
        WHEN 'changed_record' THEN count(DISTINCT [value]) > 1
        WHEN 'malformed_value' THEN bool_and(fault IS NOT DISTINCT FROM 'malformed_value')
        WHEN 'invalid_value' THEN bool_and(fault IS NOT DISTINCT FROM 'invalid_value')
        WHEN 'orphan_reference' THEN count(parent) > 0 AND count(resolves) = 0
        ELSE false
    END AS confirmed
FROM known_issues
LEFT JOIN matches USING (issue_id)
LEFT JOIN delivered_values USING (dataset, row_id, column_name)
LEFT JOIN foreign_keys USING (dataset, column_name)
LEFT JOIN parent_keys USING (parent, value)
GROUP BY issue_id, category
