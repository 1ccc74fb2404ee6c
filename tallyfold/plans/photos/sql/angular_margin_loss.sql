-- uses: cosine_class_scores, photo_dataset_labels
WITH logits AS (
    SELECT photo_id, l.class_id, s.class_id = l.class_id AS is_true,
           45 * CASE WHEN NOT is_true THEN score WHEN score > cos(pi() - 0.1) THEN cos(acos(least(score, 1)) + 0.1)
                     ELSE score - 0.1 * sin(pi() - 0.1) END AS z
    FROM cosine_class_scores s JOIN photo_dataset_labels l USING (photo_id)
), photos AS (
    SELECT class_id, sum(exp(z)) FILTER (is_true) / sum(exp(z)) AS q FROM logits GROUP BY photo_id, class_id
)
SELECT class_id, count(*) AS n, avg(-ln(q)) AS cross_entropy, avg(-pow(1 - q, 1.33) * ln(q)) AS focal
FROM photos
GROUP BY ALL
