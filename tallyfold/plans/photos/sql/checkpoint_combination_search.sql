-- uses: combined_predictions, photo_dataset_labels
WITH classes AS (
    SELECT mask_model, gender_model, age_model, k, count(*) FILTER (class_id = k) AS n_true,
           count(*) FILTER (prediction = k) AS n_predicted, count(*) FILTER (class_id = prediction) AS n_correct
    FROM combined_predictions JOIN photo_dataset_labels USING (photo_id)
    JOIN range(18) ks(k) ON k IN (class_id, prediction)
    GROUP BY ALL
), rated AS (
    SELECT mask_model, gender_model, age_model, sum(n_true)::BIGINT AS n, sum(n_correct) / sum(n_true) AS accuracy,
           avg(2 * n_correct / (n_true + n_predicted)) AS macro_f1
    FROM classes GROUP BY ALL
)
SELECT *, (row_number() OVER (ORDER BY round(macro_f1, 9) DESC, mask_model, gender_model, age_model))::INT AS rank
FROM rated
