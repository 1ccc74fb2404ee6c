-- uses: gated_scores
WITH summed AS (
    SELECT fold, file_name, y, x, k, sum(score) AS score
    FROM gated_scores WHERE subset = 'test' AND head < 4 AND y % 2 = 0 AND x % 2 = 0 GROUP BY ALL
), pixels AS (
    SELECT fold, file_name, y, x, min(k) AS k
    FROM (FROM summed QUALIFY max(score) OVER (PARTITION BY fold, file_name, y, x) - score <= 1e-9)
    GROUP BY ALL
)
SELECT fold, file_name AS image_id, string_agg(k, ' ' ORDER BY y, x) AS prediction_string FROM pixels GROUP BY ALL
