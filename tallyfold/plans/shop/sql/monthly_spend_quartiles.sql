-- uses: monthly_spend
SELECT year_month, count(*) AS n_customers, quantile_cont(total::DOUBLE, 0.25) AS q1,
       quantile_cont(total::DOUBLE, 0.5) AS median, quantile_cont(total::DOUBLE, 0.75) AS q3,
       avg((total > 300)::INT) AS share_over_300
FROM monthly_spend
GROUP BY ALL
