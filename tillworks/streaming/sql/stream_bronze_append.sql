SELECT source_file, count(*) AS row_count, count(order_item_id) AS filled_keys,
    timezone('UTC', max(received_at)) AS last_received_at
FROM raw_order_items
GROUP BY source_file
