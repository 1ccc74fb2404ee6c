-- uses: class_log_probabilities
WITH means AS (
    SELECT model, count(*) FILTER (is_true) AS n, avg(-log_p) FILTER (is_true) AS entropy,
           avg(-pow(1 - exp(log_p), 2) * log_p) FILTER (is_true) AS focal,
           avg(-pow(1 - exp(log_p), 1.33) * log_p) FILTER (is_true) AS mild_focal,
           sum(-if(is_true, 0.9, 0.1 / 17) * log_p) / n AS smoothed
    FROM class_log_probabilities GROUP BY model
), classes AS (
    SELECT model, sum(exp(log_p) * is_true::INT) AS own, own / (sum(exp(log_p)) + 1e-7) AS p,
           own / (sum(is_true::INT) + 1e-7) AS r
    FROM class_log_probabilities GROUP BY model, k
), soft AS (
    SELECT model, 1 - avg(least(greatest(2 * p * r / (p + r + 1e-7), 1e-7), 1 - 1e-7)) AS f1 FROM classes GROUP BY model
)
SELECT model, unnest(['cross_entropy', 'focal', 'label_smoothing', 'f1', 'f1_focal']) AS metric, n,
       unnest([entropy, focal, smoothed, f1, 0.4 * f1 + 0.6 * mild_focal]) AS loss
FROM means JOIN soft USING (model)
