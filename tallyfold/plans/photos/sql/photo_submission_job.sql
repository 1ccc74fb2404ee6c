-- uses: combined_predictions
WITH images AS (
    SELECT string_split(path, '/')[-1] AS image_id, min(photo_id) AS photo_id
    FROM face_photos WHERE starts_with(path, 'eval/') GROUP BY ALL
)
SELECT image_id, prediction AS ans
FROM images
LEFT JOIN (FROM combined_predictions WHERE mask_model = 0 AND gender_model = 0 AND age_model = 0) USING (photo_id)
