-- uses: merchandise, log_months
WITH customers AS (
    SELECT customer_id, row_number() OVER (ORDER BY sum(total) DESC, customer_id) <= 5 AS top_five
    FROM merchandise WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, year_month, coalesce(sum(quantity), 0)::BIGINT AS quantity,
       coalesce(sum(total), 0)::DOUBLE AS total, top_five
FROM (SELECT * FROM customers, log_months)
LEFT JOIN merchandise USING (customer_id, year_month)
GROUP BY ALL
