-- uses: labelled_scores
WITH scoped AS (
    SELECT year_month, model, unnest([fold, NULL]) AS fold, label, probability
    FROM labelled_scores WHERE kind = 'oof' AND used
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY year_month, model, fold ORDER BY probability)
              + (count(*) OVER (PARTITION BY year_month, model, fold, probability) - 1) / 2 AS mid_rank
    FROM scoped
), areas AS (
    SELECT year_month, model, fold, count(*) AS n,
           (sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS auc
    FROM ranked GROUP BY ALL
)
SELECT year_month, model, fold, n, auc AS fold_auc, avg(auc) FILTER (fold IS NOT NULL) OVER runs AS mean_auc,
       max(auc) FILTER (fold IS NULL) OVER runs AS pooled_auc
FROM areas
WINDOW runs AS (PARTITION BY year_month, model)
QUALIFY fold IS NOT NULL
