-- uses: class_log_probabilities
SELECT photo_id, model, sum(-log_p) FILTER (is_true) AS cross_entropy,
       sum(-pow(1 - exp(log_p), 2) * log_p) FILTER (is_true) AS focal,
       sum(-if(is_true, 0.9, 0.1 / 17) * log_p) AS label_smoothing
FROM class_log_probabilities
GROUP BY ALL
