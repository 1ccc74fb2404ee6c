-- uses: validation_pixels
WITH classes AS (
    SELECT fold, count(*) FILTER (true_class = k) AS n_true,
           count(*) FILTER (true_class = predicted_class) AS n_correct,
           n_correct / count(*) AS iou
    FROM (SELECT *, unnest(list_distinct([true_class, predicted_class])) AS k FROM validation_pixels WHERE head = 6)
    GROUP BY fold, k
)
SELECT fold, sum(n_true)::BIGINT AS n_pixels, sum(n_correct) / sum(n_true) AS accuracy,
       avg(n_correct / nullif(n_true, 0)) AS mean_class_accuracy, avg(iou) AS mean_iou,
       sum(iou * n_true) / sum(n_true) AS weighted_iou
FROM classes
GROUP BY fold
