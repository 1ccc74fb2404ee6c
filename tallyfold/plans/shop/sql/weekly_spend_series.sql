SELECT customer_id, ds,
       coalesce(sum(total) FILTER (order_date::DATE > ds - 7 AND order_date::DATE < ds), 0)::DOUBLE AS y
FROM purchase_log, (SELECT DATE '2011-11-01' - 7 * week::INT AS ds FROM range(10) weeks(week))
WHERE customer_id IS NOT NULL AND order_date < '2011-12-01'
GROUP BY ALL
