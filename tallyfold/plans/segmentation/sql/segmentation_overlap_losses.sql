-- uses: validation_scores
WITH classes AS (
    SELECT fold, head, sum(exp(log_p) * t) AS i, sum(exp(log_p) + t) AS s,
           if(max(t) = 1, 2 * i / s, 1) AS dice, if(max(t) = 1, i / (s - i), 1) AS jaccard
    FROM validation_scores GROUP BY fold, head, k
), pooled AS (
    SELECT fold, head, avg(1 - dice) AS dice_loss, avg(1 - jaccard) AS jaccard_loss,
           avg(-ln(greatest(dice, 1e-7))) AS log_dice_loss, avg(-ln(greatest(jaccard, 1e-7))) AS log_jaccard_loss
    FROM classes GROUP BY ALL
), images AS (
    SELECT fold, head, sum(exp(log_p) * t) AS i, sum(exp(log_p) + t) AS s FROM validation_scores
    GROUP BY fold, head, file_name
)
SELECT *
FROM pooled JOIN (SELECT fold, head, avg(1 - i / (s - i)) AS image_iou_loss FROM images GROUP BY ALL) USING (fold, head)
