-- Each epoch's last entry, if it has a score, with its place in its series.
SELECT *, row_number() OVER (PARTITION BY run_id, head ORDER BY epoch) AS place
FROM (FROM metric_history QUALIFY row_number() OVER (PARTITION BY run_id, head, epoch ORDER BY entry_no DESC) = 1)
WHERE NOT isnan(score)
