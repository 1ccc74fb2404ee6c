-- uses: multilabel_slots
WITH counted AS (
    SELECT model, slot, count(*) AS n, count(*) FILTER (t = 1) AS n_positive, count(*) FILTER (z > 0) AS flagged,
           count(*) FILTER (t = 1 AND z > 0) AS hits, avg(entropy) AS loss
    FROM multilabel_slots GROUP BY ALL
)
SELECT model, slot, n, n_positive, hits / greatest(flagged, 1) AS precision, hits / greatest(n_positive, 1) AS recall,
       2 * hits / greatest(flagged + n_positive, 1) AS f1, loss
FROM counted
