-- Every line with text, with its fields and its problem; and one row for each delivery and dataset.
text_lines AS (
    SELECT *, dataset != 'orders' AND line_no = min(line_no) OVER (PARTITION BY delivery_id, dataset, file_name) AS is_header
    FROM landing_lines JOIN datasets USING (dataset)
    WHERE trim(line_text, ' ') != ''
),
csv_lines AS (
    SELECT *,
        list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1),
            lambda field: nullif(if(regexp_full_match(field, '".*"'), regexp_replace(field[2:-2], '\\(["\\])', '\1', 'g'), field), '')
        ) AS fields,
        CASE WHEN NOT is_header THEN if(len(fields) = len(data_columns), NULL, 'field_count')
             WHEN list_transform(fields, lambda field: lower(field)) IS DISTINCT FROM data_columns THEN 'wrong_header'
        END AS problem
    FROM text_lines
    WHERE dataset != 'orders'
),
json_lines AS (
    SELECT * EXCLUDE (object, names, texts),
        list_transform(data_columns, lambda name: texts[-list_position(list_reverse(names), name)]) AS fields,
        CASE WHEN object IS NULL THEN 'invalid_json' WHEN list_sort(names) != list_sort(data_columns) THEN 'field_set'
        END AS problem
    FROM (
        SELECT *, json_keys(object) AS names, json_extract_string(object, '$$.*') AS texts
        FROM (
            SELECT *, if(json_valid(line_text) AND regexp_full_match(line_text, '(?s)\s*\{(.*[^,\s])?\s*\}\s*'), line_text, NULL) AS object
            FROM text_lines
            WHERE dataset = 'orders'
        )
    )
),
parsed_lines AS (
    FROM csv_lines UNION ALL BY NAME FROM json_lines
),
folders AS (
    SELECT delivery_id, dataset,
        (delivery_id, dataset) IN (SELECT (delivery_id, dataset) FROM landing_lines) AS has_files,
        count(*) FILTER (NOT is_header) AS records,
        count(problem) AS bad_lines,
        count(*) FILTER (problem = 'wrong_header') AS wrong_headers,
        count(*) FILTER (problem != 'field_set') = 0 AS is_readable
    FROM (
        SELECT DISTINCT delivery_id, unnest((SELECT list(dataset) FROM datasets)) AS dataset
        FROM (SELECT DISTINCT delivery_id FROM landing_lines SEMI JOIN datasets USING (dataset))
    )
    LEFT JOIN parsed_lines USING (delivery_id, dataset)
    GROUP BY delivery_id, dataset
),
sound_deliveries AS (
    SELECT delivery_id FROM folders GROUP BY delivery_id HAVING bool_and(records > 0 AND bad_lines = 0)
)
