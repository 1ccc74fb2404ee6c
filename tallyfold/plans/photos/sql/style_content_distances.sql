-- uses: gram_matrices, photo_dataset_labels
WITH cells AS (
    SELECT photo_id, i, j, gram FROM gram_matrices
    UNION
    SELECT photo_id, j, i, gram FROM gram_matrices
), photos AS MATERIALIZED (
    SELECT photo_id, subject, gram, activations::DOUBLE[] AS features
    FROM (SELECT photo_id, list(gram ORDER BY i, j) AS gram FROM cells GROUP BY photo_id)
    JOIN photo_features USING (photo_id)
    JOIN photo_dataset_labels USING (photo_id)
)
SELECT a.photo_id AS photo_a, b.photo_id AS photo_b, pow(list_distance(a.gram, b.gram), 2) / 256 AS style,
       CASE WHEN len(a.features) = len(b.features)
            THEN list_avg([pow(pair[1] - pair[2], 2) FOR pair IN list_zip(a.features, b.features)]) END AS content,
       1000 * style + content AS distance
FROM photos a
JOIN photos b ON a.subject = b.subject AND a.photo_id < b.photo_id
