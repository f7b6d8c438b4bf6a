-- uses: checked_rows
WITH RECURSIVE emails AS (
    SELECT DISTINCT customer_id, translate(email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM customer_rows
    WHERE customer_id IS NOT NULL
),
reachable(customer_id, other) AS (
    SELECT customer_id, customer_id FROM emails
    UNION
    SELECT reachable.customer_id, theirs.customer_id
    FROM reachable JOIN emails AS own ON own.customer_id = other JOIN emails AS theirs USING (address)
    WHERE NOT ends_with(address, '.invalid')
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY customer_id
