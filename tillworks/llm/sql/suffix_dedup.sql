-- Every 50-byte window of every document, spelled out. Two hex digits stand for a byte.
WITH texts AS (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, strlen(coalesce(text, '')) AS n_bytes FROM documents
),
positions AS (
    SELECT doc_id, position, substring(digits, 2 * position + 1, 100) AS ahead
    FROM (SELECT doc_id, digits, unnest(range(n_bytes)) AS position FROM texts)
),
windows AS (
    SELECT *, length(ahead) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY ahead) AS repeats FROM positions
),
bytes AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY position ROWS 49 PRECEDING) AS removed FROM windows
),
runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY position) AS opens FROM bytes
)
SELECT doc_id, n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(ahead[:2], '' ORDER BY position) FILTER (NOT removed), ''))) AS kept_sha256
FROM texts LEFT JOIN runs USING (doc_id)
GROUP BY doc_id, n_bytes
