-- uses: validation_scores
WITH pixels AS (
    SELECT fold, head, sum(-(0.9 * t + 0.1 / 12) * log_p) AS loss FROM validation_scores
    GROUP BY file_name, fold, head, y, x
), heads AS (
    SELECT fold, count(*) // 5 AS n_pixels, avg(loss) FILTER (head = 0) AS head0, avg(loss) FILTER (head = 1) AS head1,
           avg(loss) FILTER (head = 2) AS head2, avg(loss) FILTER (head = 3) AS head3,
                  avg(loss) FILTER (head = 4) AS head4
    FROM pixels GROUP BY fold
), images AS (
    SELECT fold, count(DISTINCT file_name) AS n_images, avg(-ln(greatest(likelihood, exp(-100)))) AS presence_loss
    FROM (SELECT DISTINCT file_name, fold, k, if(is_present = 1, gate, 1 - gate) AS likelihood FROM validation_scores)
    GROUP BY fold
)
SELECT fold, n_images, n_pixels, head0, head1, head2, head3, head4, presence_loss,
       head0 + head1 + head2 + head3 + head4 + presence_loss AS total_loss
FROM images JOIN heads USING (fold)
