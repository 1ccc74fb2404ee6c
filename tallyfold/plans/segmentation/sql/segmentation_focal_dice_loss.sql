-- uses: validation_scores
WITH classes AS (
    SELECT fold, head, avg(pow(1 - exp(-b), 2) * b) AS focal,
           if(max(t) = 1, 1 - 2 * sum(exp(log_p) * t) / sum(exp(log_p) + t), 0) AS dice
    FROM (SELECT *, greatest(score, 0) - score * t + ln(1 + exp(-abs(score))) AS b FROM validation_scores)
    GROUP BY fold, head, k
)
SELECT fold, head, sum(focal) AS focal_loss, sum(focal) + avg(dice) AS focal_dice_loss FROM classes GROUP BY ALL
