-- uses: usable_photo_scores
SELECT g.photo_id, g.prediction AS gender, a.prediction AS band
FROM usable_photo_scores g
LEFT JOIN usable_photo_scores a ON a.photo_id = g.photo_id AND a.model = 0 AND a.task = 'age_if_' || g.prediction
WHERE g.task = 'gender' AND g.model = 0
