-- The photo embeddings with 32 finite values, and their lengths.
SELECT photo_id, embedding::DOUBLE[] AS vector, sqrt(list_sum([v * v FOR v IN vector])) AS norm
FROM photo_features
WHERE len(embedding) = 32 AND len([v FOR v IN embedding IF isfinite(v)]) = 32
