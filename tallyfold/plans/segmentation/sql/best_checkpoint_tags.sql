-- uses: scored_epochs
WITH tagged AS (
    SELECT run_id, head, epoch,
           CASE WHEN count(*) OVER earlier = 0 THEN 'all'
                WHEN score > max(score) OVER earlier AND loss < min(loss) OVER earlier THEN 'all'
                WHEN score > max(score) OVER earlier THEN 'mIoU'
                WHEN loss < min(loss) OVER earlier THEN 'loss' END AS tag,
           score, loss
    FROM scored_epochs
    WHERE NOT isnan(loss)
    WINDOW earlier AS (PARTITION BY run_id, head ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *, epoch = max(epoch) OVER (PARTITION BY run_id, head, tag) AS kept FROM tagged WHERE tag IS NOT NULL
