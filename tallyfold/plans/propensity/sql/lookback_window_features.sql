-- uses: line_series
WITH lines AS (
    SELECT * FROM line_series WHERE months_back = 6 AND customer_id IS NOT NULL
), observed AS (
    SELECT *, (v - min(v) OVER (PARTITION BY customer_id, series))::DOUBLE AS shifted
    FROM (SELECT customer_id, COLUMNS('^(quantity|price|total|cumsum_.*|.*_diff)$')::DECIMAL(38, 2) FROM lines)
    UNPIVOT INCLUDE NULLS (v FOR series IN (COLUMNS(* EXCLUDE (customer_id))))
), described AS (
    SELECT customer_id, series, avg(v) AS mean, max(v)::DOUBLE AS max, min(v)::DOUBLE AS min,
           coalesce(sum(v), 0)::DOUBLE AS sum, count(v) AS count, stddev_samp(shifted) AS std,
           CASE WHEN count(v) < 3 THEN NULL WHEN min(v) = max(v) THEN 0 ELSE skewness(shifted) END AS skew,
           median(v::DOUBLE) AS median, max(shifted) AS range,
           if(series LIKE '%diff', NULL, quantile_cont(shifted, 0.75) - quantile_cont(shifted, 0.25)) AS iqr
    FROM observed
    GROUP BY customer_id, series
), customers AS (
    SELECT customer_id, count(DISTINCT order_id) AS order_id_nunique, count(DISTINCT product_id) AS product_id_nunique,
           first(order_ts ORDER BY line_no) AS order_ts_first, last(order_ts ORDER BY line_no) AS order_ts_last
    FROM lines GROUP BY ALL
)
SELECT * FROM described JOIN customers USING (customer_id)
