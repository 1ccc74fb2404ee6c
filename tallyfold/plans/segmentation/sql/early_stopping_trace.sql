-- uses: scored_epochs
WITH records AS (
    SELECT *, max(score) OVER (PARTITION BY run_id, head ORDER BY epoch) AS best_score FROM scored_epochs
), stretches AS (
    SELECT *, count(*) FILTER (score = best_score) OVER (PARTITION BY run_id, head ORDER BY epoch) AS saves FROM records
), counted AS (
    SELECT *, (row_number() OVER (PARTITION BY run_id, head, saves ORDER BY epoch) - 1)::INT AS counter FROM stretches
)
SELECT run_id, head, epoch, counter = 0 AS saved, best_score, counter,
       max(counter) OVER (PARTITION BY run_id, head ORDER BY epoch) >= 7 AS stopped
FROM counted
