-- uses: clustered_lines
SELECT cluster_id, strftime(order_date, '%Y-%m') AS year_month,
       avg(total) AS total_mean, min(total)::DOUBLE AS total_min,
       median(total::DOUBLE) AS total_median, max(total)::DOUBLE AS total_max,
       avg(quantity) AS quantity_mean, min(quantity)::DOUBLE AS quantity_min,
       median(quantity::DOUBLE) AS quantity_median, max(quantity)::DOUBLE AS quantity_max
FROM clustered_lines
GROUP BY ALL
