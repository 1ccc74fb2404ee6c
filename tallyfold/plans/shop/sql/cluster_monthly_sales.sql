-- uses: clustered_lines, log_months
WITH grid AS (SELECT * FROM (SELECT DISTINCT cluster_id FROM clustered_lines), log_months)
SELECT g.cluster_id, g.year_month, coalesce(sum(total), 0)::DOUBLE AS total, coalesce(sum(quantity),
       0)::BIGINT AS quantity
FROM grid g
LEFT JOIN clustered_lines l ON l.cluster_id = g.cluster_id AND strftime(order_date, '%Y-%m') = g.year_month
GROUP BY ALL
