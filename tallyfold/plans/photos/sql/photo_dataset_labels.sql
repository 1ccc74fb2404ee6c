WITH parts AS (
    SELECT photo_id, regexp_extract(
               path, '(?:^|/)([^/_]*)_([^/_]*)_[^/_]*_([0-9]+)/([^/]*)$', ['subject', 'gender', 'age', 'name']
           ) AS part
    FROM face_photos
), labels AS (
    SELECT photo_id, part.subject AS subject,
           CASE WHEN part.name LIKE '%incorrect%' THEN 1 WHEN part.name LIKE '%normal%' THEN 2
                WHEN part.name LIKE '%mask%' THEN 0 END AS mask,
           if(part.gender LIKE '%fe%', 0, 1) AS gender, TRY_CAST(part.age AS INT) AS age,
           CASE WHEN age <= 29 THEN 0 WHEN age <= 59 THEN 1 WHEN age <= 200 THEN 2 END AS band
    FROM parts
)
SELECT *, 6 * mask + 3 * gender + band AS class_id,
       gender || ['100', '010', '001'][mask + 1] || ['100', '010', '001'][band + 1] AS multi_hot
FROM labels
WHERE mask IS NOT NULL AND band IS NOT NULL
