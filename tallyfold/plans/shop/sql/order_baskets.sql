-- uses: merchandise
SELECT order_id, string_agg(product, ',' ORDER BY line_no) AS products, count(*)::INT AS basket_size
FROM merchandise
GROUP BY ALL
