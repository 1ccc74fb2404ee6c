SELECT DISTINCT customer_id, 0::DOUBLE AS probability
FROM purchase_log
WHERE customer_id IS NOT NULL AND order_date < '2011-12-01'
