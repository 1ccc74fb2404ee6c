-- uses: validation_scores
WITH pixels AS (
    SELECT fold, file_name, head, y, x, true_class, sum(pow(1 - exp(-b), 2) * b) AS focal,
           sum(-(0.9 * t + 0.1 / 12) * log_p) AS smoothed
    FROM (SELECT *, greatest(score, 0) - score * t + ln(1 + exp(-abs(score))) AS b FROM validation_scores)
    GROUP BY ALL
)
SELECT * EXCLUDE (focal, smoothed), if(focal < 1e-9, 0, focal) AS focal_loss,
       if(smoothed < 1e-9, 0, smoothed) AS smoothed_loss
FROM pixels
