-- uses: photo_dataset_labels
SELECT photo_id, unnest(generate_series(1, ceil(5000 / n)::BIGINT))::INT AS copy_no, class_id
FROM (SELECT *, count(*) OVER (PARTITION BY class_id) AS n FROM photo_dataset_labels)
