-- uses: usable_embeddings, photo_dataset_labels
WITH means AS (
    SELECT class_id, place, avg(vector[place]) AS v
    FROM usable_embeddings JOIN photo_dataset_labels USING (photo_id), range(1, 33) places(place)
    GROUP BY ALL
), prototypes AS (
    SELECT class_id, list(v ORDER BY place) AS centre, sqrt(sum(v * v)) AS centre_norm FROM means GROUP BY ALL
), scores AS (
    SELECT photo_id, class_id, list_dot_product(vector, centre) / ((norm + 1e-6) * (centre_norm + 1e-6)) AS score,
           max(score) OVER (PARTITION BY photo_id) AS best
    FROM usable_embeddings, prototypes
)
SELECT photo_id, class_id, score,
       class_id = min(class_id) FILTER (best - score <= 1e-9) OVER (PARTITION BY photo_id) AS is_best
FROM scores
