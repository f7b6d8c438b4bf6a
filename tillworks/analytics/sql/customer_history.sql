-- uses: amended_extract
-- uses: checked_rows source=amended
WITH versions AS (
    FROM (
        SELECT DISTINCT customer_id, first_name, last_name, email, city, country, signup_date, updated_at
        FROM customer_rows
        WHERE len(faults) = 0
    )
    QUALIFY count(*) OVER (PARTITION BY customer_id, updated_at) = 1
)
SELECT customer_id, (row_number() OVER in_time)::INTEGER AS version_no,
    first_name, last_name, email, city, country, signup_date,
    updated_at AS valid_from, lead(updated_at) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM versions
WINDOW in_time AS (PARTITION BY customer_id ORDER BY updated_at)
