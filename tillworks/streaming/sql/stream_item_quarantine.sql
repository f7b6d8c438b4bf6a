-- uses: checked_rows
-- uses: silver_tables
SELECT order_item_id AS record_key,
    array_to_string(list_transform(faults || reference_faults, lambda entry: entry.reason || ':' || entry."column"), ',')
        AS reasons,
    source_file
FROM items_with_references
WHERE len(faults || reference_faults) > 0
