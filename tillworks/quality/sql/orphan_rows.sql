-- uses: datasets
-- uses: checked_rows
-- uses: delivered_values
SELECT child.dataset, child.record_key, column_name, value AS reference_value,
    EXISTS (
        FROM delivered_rows AS other
        WHERE other.dataset = parent AND trim(other.record_key, ' ') = nullif(trim(value, ' '), '')
    ) AS resolves_when_trimmed
FROM delivered_values AS child
JOIN foreign_keys USING (dataset, column_name)
ANTI JOIN delivered_rows AS target ON target.dataset = parent AND target.record_key = value
