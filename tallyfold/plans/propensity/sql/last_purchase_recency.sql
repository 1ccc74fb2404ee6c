WITH customers AS (
    SELECT customer_id, max(order_date) AS last_purchase, floor(epoch(max(order_date))) AS since_epoch,
           coalesce(sum(total) FILTER (strftime(order_date, '%Y-%m') = '2011-11'), 0) AS spent
    FROM purchase_log WHERE customer_id IS NOT NULL GROUP BY ALL
)
SELECT customer_id, last_purchase,
       floor((since_epoch - epoch(TIMESTAMP '2009-11-01')) / 86400)::INT AS days_from_origin,
       CASE WHEN since_epoch > 0 THEN ln(since_epoch / 1e9) END AS log_time,
       spent::DOUBLE AS total, (spent > 300)::INT AS label
FROM customers
