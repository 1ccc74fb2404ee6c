-- uses: customer_activity
WITH history AS (
    SELECT customer_id, sum(total)::DOUBLE AS total_sum, count(*) AS total_count, avg(total) AS total_mean,
           median(total::DOUBLE) AS total_median, stddev_samp(total) AS total_std,
           count(DISTINCT order_id) AS order_id_nunique
    FROM purchase_log
    WHERE order_date > '2011-05-01' AND order_date < '2011-11-01'
    GROUP BY ALL
)
SELECT customer_id, year_month, total::DOUBLE AS total, label, history.* EXCLUDE (customer_id)
FROM customer_activity LEFT JOIN history USING (customer_id)
WHERE year_month = '2011-11'
