WITH numbers AS (
    SELECT unnest(['quantity', 'price', 'total', 'customer_id']) AS column_name,
           unnest([quantity, price, total, customer_id]::DECIMAL(38, 2)[]) AS v
    FROM purchase_log
), texts AS (
    SELECT unnest(['order_id', 'product_id', 'description']) AS column_name,
           unnest([order_id, product_id, description]) AS v
    FROM purchase_log
), top AS (
    SELECT column_name, v AS top_value, count(*) AS top_count
    FROM texts
    WHERE v IS NOT NULL
    GROUP BY column_name, v
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY top_count DESC, v) = 1
), described AS (
    SELECT column_name, count(v) AS n, count(DISTINCT v) AS n_distinct, avg(v) AS mean, stddev_samp(v) AS std,
           min(v)::DOUBLE AS min, quantile_cont(v::DOUBLE, 0.25) AS q1, quantile_cont(v::DOUBLE, 0.5) AS median,
           quantile_cont(v::DOUBLE, 0.75) AS q3, max(v)::DOUBLE AS max
    FROM numbers GROUP BY ALL
    UNION ALL BY NAME
    SELECT column_name, count(v) AS n, count(DISTINCT v) AS n_distinct FROM texts GROUP BY ALL
)
SELECT column_name, coalesce(d.n, 0) AS n, (SELECT count(*) FROM purchase_log) - coalesce(d.n, 0) AS n_null,
       coalesce(n_distinct, 0) AS n_distinct, mean, std, min, q1, median, q3, max, top_value, top_count
FROM unnest(['order_id', 'product_id', 'description', 'quantity', 'price', 'customer_id', 'total']) names(column_name)
LEFT JOIN described d USING (column_name)
LEFT JOIN top USING (column_name)
