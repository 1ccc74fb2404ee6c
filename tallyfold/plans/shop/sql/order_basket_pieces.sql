-- uses: merchandise
SELECT order_id, piece, string_agg(product, ',' ORDER BY line_no) AS products, count(*)::INT AS n_lines
FROM (SELECT *, (row_number() OVER (PARTITION BY order_id ORDER BY line_no) - 1) // 256 AS piece FROM merchandise)
GROUP BY ALL
