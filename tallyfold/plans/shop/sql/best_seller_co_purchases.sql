-- uses: merchandise
WITH best AS (SELECT product FROM merchandise GROUP BY product ORDER BY sum(total) DESC, product LIMIT 3)
SELECT anchor, product AS item, count(*) AS n_lines
FROM (SELECT DISTINCT order_id, product AS anchor FROM merchandise JOIN best USING (product))
JOIN merchandise USING (order_id)
GROUP BY ALL
