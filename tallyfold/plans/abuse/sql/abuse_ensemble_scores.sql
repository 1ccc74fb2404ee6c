WITH members AS (
    SELECT ensemble, len(weights) AS n_members, generate_subscripts(weights, 1) - 1 AS model,
           unnest(weights)::DOUBLE AS weight
    FROM (VALUES ('weighted5', [1, 1.1, 1.2, 1.3, 1.4]), ('sum3', [1, 1, 1]), ('sum4', [1, 1, 1, 1]),
                 ('sum6', [1, 1, 1, 1, 1, 1])) ensembles(ensemble, weights)
), usable AS (
    SELECT DISTINCT session_id, model, logits
    FROM session_scores WHERE len(logits) = 2 AND isfinite(logits[1]) AND isfinite(logits[2])
), combined AS (
    SELECT ensemble, session_id, sum(weight * logits[1]) AS logit0, sum(weight * logits[2]) AS logit1
    FROM usable JOIN members USING (model)
    GROUP BY ensemble, session_id, n_members
    HAVING count(*) = n_members
)
SELECT *, (1 + tanh((logit1 - logit0) / 2)) / 2 AS probability, (logit1 - logit0 > 1e-9)::INT AS prediction
FROM combined
