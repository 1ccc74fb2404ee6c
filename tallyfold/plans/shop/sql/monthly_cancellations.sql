SELECT strftime(order_date, '%Y-%m') AS year_month, starts_with(order_id, 'C') AS cancelled, count(*) AS n_lines,
       count(DISTINCT order_id) AS n_orders, count(DISTINCT customer_id) AS n_customers,
       sum(quantity)::BIGINT AS quantity, sum(total)::DOUBLE AS total
FROM purchase_log
GROUP BY ALL
