-- Each customer's totals in the months in which they have a line.
SELECT customer_id, strftime(order_date, '%Y-%m') AS year_month,
       count(*) AS n_lines, sum(quantity)::BIGINT AS quantity, sum(total) AS total
FROM purchase_log
WHERE customer_id IS NOT NULL
GROUP BY ALL
