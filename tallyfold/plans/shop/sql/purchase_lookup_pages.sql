WITH busiest AS (
    SELECT customer_id FROM purchase_log WHERE customer_id IS NOT NULL
    GROUP BY customer_id ORDER BY count(*) DESC, customer_id LIMIT 1
), found AS (
    SELECT 'manual' AS lookup, 0 AS skipped, * FROM purchase_log WHERE product_id = 'M'
    UNION ALL
    SELECT 'busiest', 500, * FROM purchase_log WHERE customer_id IN (SELECT customer_id FROM busiest)
)
SELECT lookup, (row_number() OVER (PARTITION BY lookup ORDER BY line_no))::INT AS row_no,
       line_no, order_id, product_id, order_date, customer_id, total
FROM found
QUALIFY row_no - skipped BETWEEN 1 AND 500
