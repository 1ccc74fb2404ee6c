WITH items AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(embedding) = 64 AND len([v FOR v IN embedding IF isfinite(v)]) = 64
      AND len([v FOR v IN embedding IF v <> 0]) > 0
), pairs AS (
    SELECT a.vec_id, b.vec_id AS neighbour_id, list_cosine_similarity(a.vector, b.vector) AS similarity
    FROM items a JOIN items b ON a.vec_id <> b.vec_id
)
SELECT vec_id, (row_number() OVER (PARTITION BY vec_id ORDER BY round(similarity, 9) DESC, neighbour_id))::INT AS rank,
       neighbour_id, similarity
FROM pairs
QUALIFY rank <= 30
