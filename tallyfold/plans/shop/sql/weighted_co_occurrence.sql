-- uses: merchandise
WITH placed AS (
    SELECT order_id, product, row_number() OVER (PARTITION BY order_id ORDER BY line_no) AS place FROM merchandise
), reach AS (
    SELECT *, unnest(range(1, least(place, 543))) AS distance FROM placed
)
SELECT least(a.product, b.product) AS product_a, greatest(a.product, b.product) AS product_b,
       sum(1 / distance) AS weight, count(*) AS n_pairs
FROM reach a
JOIN placed b ON a.order_id = b.order_id AND b.place = a.place - distance
WHERE a.product <> b.product
GROUP BY ALL
