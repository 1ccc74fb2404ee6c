SELECT customer_id,
       count(*) FILTER (product_id IN ('TEST001', 'TEST002')) AS test_lines,
       count(*) FILTER (product_id = 'ADJUST') AS adjust_lines,
       count(*) FILTER (product_id = 'POST') AS post_lines,
       count(*) AS n_lines, sum(total)::DOUBLE AS net_total, min(order_date) AS first_order,
              max(order_date) AS last_order
FROM purchase_log
WHERE customer_id IN (SELECT customer_id FROM purchase_log WHERE product_id IN ('TEST001', 'TEST002', 'ADJUST', 'POST'))
GROUP BY ALL
