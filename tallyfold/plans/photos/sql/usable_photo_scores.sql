-- The classifier outputs with complete, finite logits, each once, with their prediction.
SELECT DISTINCT photo_id, task, model, logits::DOUBLE[] AS logits, list_position(logits,
       list_max(logits)) - 1 AS prediction
FROM photo_scores
JOIN (VALUES ('mask', 3), ('gender', 2), ('age', 10), ('class', 18), ('age_if_0', 3), ('age_if_1', 3), ('multilabel',
       7))
    tasks(task, n) USING (task)
WHERE len(logits) = n AND len([z FOR z IN logits IF isfinite(z)]) = n
