-- uses: usable_embeddings, photo_dataset_labels
WITH nearest AS (
    SELECT q.photo_id, g.class_id, list_cosine_similarity(q.vector, g.vector) AS similarity
    FROM (FROM usable_embeddings JOIN face_photos USING (photo_id) WHERE starts_with(path, 'eval/')) q
    JOIN (FROM usable_embeddings JOIN photo_dataset_labels USING (photo_id)) g ON q.photo_id <> g.photo_id
    WHERE q.norm > 0 AND g.norm > 0
    QUALIFY row_number() OVER (PARTITION BY q.photo_id ORDER BY round(similarity, 9) DESC, g.photo_id) <= 5
)
SELECT photo_id, class_id AS predicted_class, count(*)::INT AS votes,
       max(max(similarity)) OVER (PARTITION BY photo_id) AS best_similarity
FROM nearest
GROUP BY photo_id, class_id
QUALIFY row_number() OVER (PARTITION BY photo_id ORDER BY count(*) DESC, class_id) = 1
