-- uses: usable_photo_scores, photo_dataset_labels
WITH classes AS (
    SELECT model, k::INT AS class_id, count(*) FILTER (l.class_id = k) AS n_true,
           count(*) FILTER (prediction = k) AS n_predicted, count(*) FILTER (l.class_id = prediction) AS n_correct
    FROM usable_photo_scores JOIN photo_dataset_labels l USING (photo_id)
    JOIN range(18) ks(k) ON k IN (l.class_id, prediction)
    WHERE task = 'class'
    GROUP BY model, k
)
SELECT *, n_correct / greatest(n_predicted, 1) AS precision, n_correct / greatest(n_true, 1) AS recall,
       2 * n_correct / (n_true + n_predicted) AS f1,
       sum(n_correct) OVER models / sum(n_true) OVER models AS accuracy, avg(f1) OVER models AS macro_f1
FROM classes
WINDOW models AS (PARTITION BY model)
