-- For each labelled photo, 18-class model and class: the log-probability, and whether that class is the true one.
-- uses: usable_photo_scores, photo_dataset_labels
WITH cells AS (
    SELECT photo_id, model, class_id, unnest(range(18)) AS k, unnest(logits) - list_max(logits) AS z
    FROM usable_photo_scores JOIN photo_dataset_labels USING (photo_id)
    WHERE task = 'class'
)
SELECT photo_id, model, class_id, k, k = class_id AS is_true,
       z - ln(sum(exp(z)) OVER (PARTITION BY photo_id, model)) AS log_p
FROM cells
