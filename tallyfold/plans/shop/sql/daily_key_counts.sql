SELECT strftime(order_date, '%Y-%m') AS year_month, strftime(order_date, '%Y-%m-%d') AS day,
       count(DISTINCT customer_id) AS n_customers, count(DISTINCT order_id) AS n_orders,
       count(DISTINCT product_id) AS n_products
FROM purchase_log
GROUP BY ALL
