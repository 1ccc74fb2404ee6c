-- Each validation pixel's true and predicted class under heads 0 to 4, their sum (5) and that of the first four (6).
-- uses: validation_scores
WITH summed AS (
    SELECT file_name, fold, variant, y, x, true_class, k, sum(score) AS score
    FROM (SELECT *, unnest(if(head < 4, [head, 5, 6], [head, 5])) AS variant FROM validation_scores)
    GROUP BY ALL
), near_best AS (
    SELECT * FROM summed QUALIFY max(score) OVER (PARTITION BY file_name, fold, variant, y, x) - score <= 1e-9
)
SELECT file_name, fold, variant AS head, y, x, true_class, min(k) AS predicted_class FROM near_best GROUP BY ALL
