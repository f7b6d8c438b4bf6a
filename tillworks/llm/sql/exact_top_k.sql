-- Every query against every other vector.
WITH components AS (
    SELECT vec_id, generate_subscripts(padded, 1) AS position, floor(256 * unnest(padded))::BIGINT AS value
    FROM (SELECT vec_id, list_append(embedding::DOUBLE[], 0) AS padded, embedding FROM embeddings)
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scores AS (
    SELECT query.vec_id AS query_id, candidate.vec_id, sum(query.value * candidate.value)::BIGINT AS score
    FROM components AS query JOIN components AS candidate USING (position)
    WHERE query.vec_id % 50 = 0 AND query.vec_id != candidate.vec_id
    GROUP BY ALL
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
