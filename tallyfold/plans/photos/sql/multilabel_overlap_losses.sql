-- uses: multilabel_slots
WITH slots AS (
    SELECT model, count(*) AS n, max(t) AS occurs, sum(p * t) AS shared, sum(p + t) AS both_sizes,
           avg(if(t = 1, 0.25, 0.75) * pow(1 - exp(-entropy), 2) * entropy) AS focal
    FROM (SELECT *, (1 + tanh(z / 2)) / 2 AS p FROM multilabel_slots)
    GROUP BY model, slot
)
SELECT model, unnest(['dice', 'jaccard', 'sigmoid_focal']) AS metric, max(n) AS n,
       unnest([avg(if(occurs = 1, 1 - 2 * shared / both_sizes, 0)),
               avg(if(occurs = 1, 1 - shared / (both_sizes - shared), 0)), sum(focal)]) AS loss
FROM slots
GROUP BY model
