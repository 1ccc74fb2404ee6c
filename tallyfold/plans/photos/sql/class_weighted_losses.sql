-- uses: class_log_probabilities, photo_dataset_labels
SELECT model, unnest(['balanced_cross_entropy', 'balanced_focal']) AS metric, count(*) AS n,
       unnest([sum(-weight * log_p), sum(-weight * pow(1 - exp(log_p), 2) * log_p)]) / sum(weight) AS loss
FROM class_log_probabilities
JOIN (SELECT class_id, 1 / count(*) AS weight FROM photo_dataset_labels GROUP BY class_id) USING (class_id)
WHERE is_true
GROUP BY model
