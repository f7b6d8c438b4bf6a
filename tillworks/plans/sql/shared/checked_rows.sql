-- Every delivered row: as sent (`sent`), trimmed (`text`), typed (the plain columns), and the row rules it breaks.
-- defaults: run= source=raw email_required=true country_required=false also_allowed_status=completed
${run}customer_rows AS (
    SELECT *, [
        {reason: if(customer_id IS NULL, 'null_key', NULL), "column": 'customer_id'},
        {reason: if(first_name IS NULL, 'missing_value', NULL), "column": 'first_name'},
        {reason: if(last_name IS NULL, 'missing_value', NULL), "column": 'last_name'},
        {reason: if(email IS NULL AND ${email_required}, 'missing_value', NULL), "column": 'email'},
        {reason: if(country IS NULL AND ${country_required}, 'missing_value', NULL), "column": 'country'},
        {reason: CASE WHEN text.signup_date IS NULL THEN 'missing_value'
                      WHEN signup_date IS NULL THEN 'malformed_value' END, "column": 'signup_date'},
        {reason: CASE WHEN text.updated_at IS NULL THEN 'missing_value'
                      WHEN updated_at IS NULL THEN 'malformed_value' END, "column": 'updated_at'}
    ].list_filter(lambda fault: fault.reason IS NOT NULL) AS faults
    FROM (
        SELECT *, text.customer_id, text.first_name, text.last_name, text.email, text.city, text.country,
            if(regexp_full_match(text.signup_date, '\d{4}-\d\d-\d\d') AND text.signup_date >= '0001',
               try_cast(text.signup_date AS DATE), NULL) AS signup_date,
            if(regexp_full_match(text.updated_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
               AND text.updated_at >= '0001', try_cast(text.updated_at AS TIMESTAMP), NULL) AS updated_at
        FROM (
            SELECT source_file, received_at,
                struct_pack(*COLUMNS(* EXCLUDE (source_file, received_at))) AS sent,
                struct_pack(
                    customer_id := nullif(trim(customer_id, ' '), ''),
                    first_name := nullif(trim(first_name, ' '), ''),
                    last_name := nullif(trim(last_name, ' '), ''),
                    email := nullif(trim(email, ' '), ''),
                    city := nullif(trim(city, ' '), ''),
                    country := nullif(trim(country, ' '), ''),
                    signup_date := nullif(trim(signup_date, ' '), ''),
                    updated_at := nullif(trim(updated_at, ' '), '')
                ) AS text
            FROM ${source}_customers
        )
    )
),
${run}product_rows AS (
    SELECT *, [
        {reason: if(product_id IS NULL, 'null_key', NULL), "column": 'product_id'},
        {reason: if(product_name IS NULL, 'missing_value', NULL), "column": 'product_name'},
        {reason: if(category IS NULL, 'missing_value', NULL), "column": 'category'},
        {reason: CASE WHEN text.unit_price IS NULL THEN 'missing_value'
                      WHEN unit_price IS NULL THEN 'malformed_value'
                      WHEN unit_price <= 0 THEN 'invalid_value' END, "column": 'unit_price'},
        {reason: CASE WHEN text.is_active IS NULL THEN 'missing_value'
                      WHEN is_active IS NULL THEN 'malformed_value' END, "column": 'is_active'}
    ].list_filter(lambda fault: fault.reason IS NOT NULL) AS faults
    FROM (
        SELECT *, text.product_id, text.product_name, text.category,
            if(regexp_full_match(text.unit_price, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*'),
               try_cast(round(try_cast(text.unit_price AS DECIMAL(38, 20)), 2) AS DECIMAL(10, 2)), NULL) AS unit_price,
            CASE lower(text.is_active) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_active
        FROM (
            SELECT source_file, received_at,
                struct_pack(*COLUMNS(* EXCLUDE (source_file, received_at))) AS sent,
                struct_pack(
                    product_id := nullif(trim(product_id, ' '), ''),
                    product_name := nullif(trim(product_name, ' '), ''),
                    category := nullif(trim(category, ' '), ''),
                    unit_price := nullif(trim(unit_price, ' '), ''),
                    is_active := nullif(trim(is_active, ' '), '')
                ) AS text
            FROM ${source}_products
        )
    )
),
${run}order_rows AS (
    SELECT *, [
        {reason: if(order_id IS NULL, 'null_key', NULL), "column": 'order_id'},
        {reason: if(customer_id IS NULL, 'missing_value', NULL), "column": 'customer_id'},
        {reason: CASE WHEN text.order_date IS NULL THEN 'missing_value'
                      WHEN order_date IS NULL THEN 'malformed_value' END, "column": 'order_date'},
        {reason: CASE WHEN status IS NULL THEN 'missing_value'
                      WHEN status NOT IN ('completed', 'shipped', 'pending', 'cancelled', '${also_allowed_status}')
                      THEN 'invalid_value' END, "column": 'status'},
        {reason: CASE WHEN channel IS NULL THEN 'missing_value'
                      WHEN channel NOT IN ('web', 'mobile', 'store') THEN 'invalid_value' END, "column": 'channel'}
    ].list_filter(lambda fault: fault.reason IS NOT NULL) AS faults
    FROM (
        SELECT *, text.order_id, text.customer_id, text.status, text.channel,
            if(regexp_full_match(text.order_date, '\d{4}-\d\d-\d\d') AND text.order_date >= '0001',
               try_cast(text.order_date AS DATE), NULL) AS order_date
        FROM (
            SELECT source_file, received_at,
                struct_pack(*COLUMNS(* EXCLUDE (source_file, received_at))) AS sent,
                struct_pack(
                    order_id := nullif(trim(order_id, ' '), ''),
                    customer_id := nullif(trim(customer_id, ' '), ''),
                    order_date := nullif(trim(order_date, ' '), ''),
                    status := nullif(trim(status, ' '), ''),
                    channel := nullif(trim(channel, ' '), '')
                ) AS text
            FROM ${source}_orders
        )
    )
),
${run}item_rows AS (
    SELECT *, [
        {reason: if(order_item_id IS NULL, 'null_key', NULL), "column": 'order_item_id'},
        {reason: if(order_id IS NULL, 'missing_value', NULL), "column": 'order_id'},
        {reason: if(product_id IS NULL, 'missing_value', NULL), "column": 'product_id'},
        {reason: CASE WHEN text.quantity IS NULL THEN 'missing_value'
                      WHEN quantity IS NULL THEN 'malformed_value'
                      WHEN quantity <= 0 THEN 'invalid_value' END, "column": 'quantity'},
        {reason: CASE WHEN text.unit_price IS NULL THEN 'missing_value'
                      WHEN unit_price IS NULL THEN 'malformed_value'
                      WHEN unit_price <= 0 THEN 'invalid_value' END, "column": 'unit_price'}
    ].list_filter(lambda fault: fault.reason IS NOT NULL) AS faults
    FROM (
        SELECT *, text.order_item_id, text.order_id, text.product_id,
            if(regexp_full_match(text.quantity, '\s*[+-]?\d+\s*'), try_cast(text.quantity AS INTEGER), NULL) AS quantity,
            if(regexp_full_match(text.unit_price, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*'),
               try_cast(round(try_cast(text.unit_price AS DECIMAL(38, 20)), 2) AS DECIMAL(10, 2)), NULL) AS unit_price
        FROM (
            SELECT source_file, received_at,
                struct_pack(*COLUMNS(* EXCLUDE (source_file, received_at))) AS sent,
                struct_pack(
                    order_item_id := nullif(trim(order_item_id, ' '), ''),
                    order_id := nullif(trim(order_id, ' '), ''),
                    product_id := nullif(trim(product_id, ' '), ''),
                    quantity := nullif(trim(quantity, ' '), ''),
                    unit_price := nullif(trim(unit_price, ' '), '')
                ) AS text
            FROM ${source}_order_items
        )
    )
)
