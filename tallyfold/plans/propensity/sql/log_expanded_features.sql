-- uses: customer_activity
SELECT customer_id, count_m, sum_m::DOUBLE AS sum_m, mean_m, ln(2 * count_m + 0.5) AS count_m_squared_n_log,
       CASE WHEN sum_m > -0.25 THEN ln(2 * sum_m + 0.5) END AS sum_m_squared_n_log,
       CASE WHEN mean_m > -0.25 THEN ln(2 * mean_m + 0.5) END AS mean_m_squared_n_log
FROM customer_activity
WHERE year_month = '2011-12'
