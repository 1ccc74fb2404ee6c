-- uses: usable_photo_scores
SELECT photo_id, prediction AS predicted_class, count(*)::INT AS votes,
       (sum(count(*)) OVER (PARTITION BY photo_id))::INT AS n_models
FROM usable_photo_scores
WHERE task = 'class'
GROUP BY photo_id, prediction
QUALIFY row_number() OVER (PARTITION BY photo_id ORDER BY count(*) DESC, prediction) = 1
