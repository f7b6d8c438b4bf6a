-- The exact join over all pairs of documents that share a five-word shingle.
WITH RECURSIVE texts AS (
    SELECT doc_id, text, regexp_extract_all(lower(text), '[^\pZ\x09-\x0D\x1C-\x1F\x{85}]+') AS words FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i + 1:i + 5], ' ') FOR i IN range(greatest(len(words) - 4, 1))]) AS shingle
    FROM texts WHERE len(words) > 0
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
),
links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS partner
    FROM sized AS one JOIN sized AS other ON one.shingle = other.shingle AND one.doc_id != other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 5 * count(*) >= 4 * (one.size + other.size - count(*))
),
reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = member
)
SELECT doc_id,
    (SELECT min(member) FROM reached WHERE reached.doc_id = texts.doc_id) AS class_id,
    (SELECT count(*) FROM links WHERE links.doc_id = texts.doc_id) AS n_links,
    if(len(words) > 0, count(*) OVER (PARTITION BY text) - 1, 0) AS n_copies
FROM texts
