-- Each photo's class under every combination of a mask, a gender and an age model.
-- uses: usable_photo_scores
SELECT photo_id, m.model AS mask_model, g.model AS gender_model, a.model AS age_model,
       6 * m.prediction + 3 * g.prediction + CASE WHEN a.prediction < 3 THEN 0 WHEN a.prediction < 9 THEN 1 ELSE 2 END
           AS prediction
FROM usable_photo_scores m JOIN usable_photo_scores g USING (photo_id) JOIN usable_photo_scores a USING (photo_id)
WHERE m.task = 'mask' AND g.task = 'gender' AND a.task = 'age'
