-- uses: gated_scores
WITH images AS (
    SELECT file_name, count(DISTINCT fold)::INT AS n_folds
    FROM gated_scores WHERE subset = 'test' GROUP BY file_name HAVING count(DISTINCT (height, width)) = 1
), summed AS (
    SELECT file_name, y, x, k, sum(score) / 5 AS score
    FROM gated_scores WHERE subset = 'test' AND y % 2 = 0 AND x % 2 = 0 GROUP BY ALL
), pixels AS (
    SELECT file_name, y, x, min(k) AS k
    FROM (FROM summed QUALIFY max(score) OVER (PARTITION BY file_name, y, x) - score <= 1e-9)
    GROUP BY ALL
)
SELECT file_name AS image_id, n_folds, string_agg(k, ' ' ORDER BY y, x) AS prediction_string
FROM pixels JOIN images USING (file_name)
GROUP BY ALL
