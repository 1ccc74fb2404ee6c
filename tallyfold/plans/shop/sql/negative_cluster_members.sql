-- uses: clustered_lines
SELECT code, cluster_id, (sum(sum(total)) OVER (PARTITION BY cluster_id))::DOUBLE AS cluster_total,
       count(*) AS n_lines, sum(total)::DOUBLE AS code_total
FROM clustered_lines
GROUP BY code, cluster_id
QUALIFY cluster_total < 0
