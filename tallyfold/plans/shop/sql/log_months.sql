-- Every calendar month from the log's first to its last, and how many months follow it.
SELECT strftime(first_day, '%Y-%m') AS year_month, row_number() OVER (ORDER BY first_day DESC) - 1 AS months_left
FROM (
    SELECT unnest(generate_series(date_trunc('month', min(order_date)), max(order_date), INTERVAL 1 MONTH)) AS first_day
    FROM purchase_log
)
