-- uses: photo_dataset_labels
WITH grid AS (
    SELECT target, unnest(range(n))::INT AS label
    FROM (VALUES ('mask', 3), ('gender', 2), ('band', 3), ('class', 18)) targets(target, n)
), observed AS (
    SELECT subject, unnest(['mask', 'gender', 'band', 'class']) AS target, unnest([mask, gender, band,
           class_id]) AS label
    FROM photo_dataset_labels
)
SELECT target, label, count(subject) AS n_photos, count(DISTINCT subject) AS n_subjects,
       count(subject) / (SELECT nullif(count(*), 0) FROM photo_dataset_labels) AS share
FROM grid LEFT JOIN observed USING (target, label)
GROUP BY target, label
