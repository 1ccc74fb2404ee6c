-- uses: labelled_scores
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY year_month, model, fold, used ORDER BY probability)
              + (count(*) OVER (PARTITION BY year_month, model, fold, used, probability) - 1) / 2 AS mid_rank
    FROM labelled_scores WHERE kind = 'test'
), counted AS (
    SELECT year_month, model, fold, count(*) FILTER (used) AS n, count(*) FILTER (NOT used) AS n_skipped,
           count(*) FILTER (used AND label = 1) AS n_positive, sum(mid_rank) FILTER (used AND label = 1) AS rank_sum,
           count(*) FILTER (used AND probability > 0.5) AS flagged,
           count(*) FILTER (used AND probability > 0.5 AND label = 1) AS hits
    FROM ranked GROUP BY ALL
)
SELECT year_month, model, fold, n, n_skipped, n_positive,
       (rank_sum - n_positive * (n_positive + 1) / 2) / nullif(n_positive * (n - n_positive), 0) AS auc,
       hits / greatest(flagged, 1) AS precision, hits / greatest(n_positive, 1) AS recall,
       2 * hits / greatest(flagged + n_positive, 1) AS f1
FROM counted
