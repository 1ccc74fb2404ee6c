-- uses: customer_activity
WITH binned AS (
    SELECT unnest(['count_m', 'mean_m']) AS feature, unnest([count_m, edges_passed]) AS bin, label
    FROM customer_activity WHERE year_month = '2011-11'
), counted AS (
    SELECT feature, bin, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative
    FROM binned GROUP BY ALL
), shares AS (
    SELECT *, nullif(n_positive, 0) / sum(n_positive) OVER (PARTITION BY feature) AS p,
           nullif(n_negative, 0) / sum(n_negative) OVER (PARTITION BY feature) AS q
    FROM counted
)
SELECT feature, bin, n_positive, n_negative, ln(p / q) AS woe,
       coalesce(sum((p - q) * ln(p / q)) OVER (PARTITION BY feature), 0) AS feature_iv
FROM shares
