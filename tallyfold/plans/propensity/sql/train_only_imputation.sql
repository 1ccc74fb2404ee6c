-- uses: customer_activity
WITH present AS (
    SELECT customer_id, strftime(order_date + INTERVAL 1 MONTH, '%Y-%m') AS year_month,
           sum(total)::DOUBLE AS total_sum, count(DISTINCT order_id)::DOUBLE AS n_orders
    FROM purchase_log
    WHERE customer_id IS NOT NULL AND order_date > date_trunc('month', order_date)
    GROUP BY ALL
), train AS (
    SELECT * FROM present WHERE year_month = '2011-11'
), fills(strategy, total_fill, orders_fill) AS (
    SELECT 'constant', -2::DOUBLE, -2::DOUBLE
    UNION ALL SELECT 'mean', avg(total_sum), avg(n_orders) FROM train
    UNION ALL SELECT 'median', median(total_sum), median(n_orders) FROM train
    UNION ALL SELECT 'most_frequent',
        (SELECT total_sum FROM train GROUP BY total_sum ORDER BY count(*) DESC, total_sum LIMIT 1),
        (SELECT n_orders FROM train GROUP BY n_orders ORDER BY count(*) DESC, n_orders LIMIT 1)
)
SELECT strategy, year_month, customer_id, coalesce(total_sum, total_fill) AS total_sum,
       coalesce(n_orders, orders_fill) AS n_orders, present.total_sum IS NULL AS imputed
FROM customer_activity LEFT JOIN present USING (customer_id, year_month), fills
