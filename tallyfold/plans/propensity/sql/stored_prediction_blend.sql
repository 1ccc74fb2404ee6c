WITH models AS (
    SELECT year_month, customer_id, model, avg(probability) AS probability, count(*) AS n
    FROM (SELECT DISTINCT * FROM spend_scores WHERE kind = 'test' AND NOT isnan(probability))
    GROUP BY ALL
)
SELECT year_month, customer_id, avg(probability) AS probability, count(*)::INT AS n_models, sum(n)::INT AS n_scores
FROM models
GROUP BY ALL
