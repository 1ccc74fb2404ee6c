-- uses: validation_pixels
WITH classes AS (
    SELECT file_name, fold, head, avg((true_class = predicted_class)::INT) AS iou
    FROM (SELECT *, unnest(list_distinct([true_class, predicted_class])) AS k FROM validation_pixels)
    GROUP BY file_name, fold, head, k
)
SELECT fold, head, count(*) AS n_images, avg(iou) AS mean_iou
FROM (SELECT file_name, fold, head, avg(iou) AS iou FROM classes GROUP BY ALL)
GROUP BY ALL
