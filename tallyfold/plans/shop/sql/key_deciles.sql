WITH keys AS (
    SELECT 'product_id' AS key_name, product_id AS id FROM purchase_log
    UNION
    SELECT 'order_id', order_id FROM purchase_log
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY key_name ORDER BY id) - 1 AS place, count(*)
           OVER (PARTITION BY key_name) AS n
    FROM keys
)
SELECT key_name, decile::INT AS decile, count(*) AS n_keys, min(id) AS first_key, max(id) AS last_key
FROM placed
JOIN range(10) deciles(decile) ON place >= n * decile // 10 AND place < n * (decile + 1) // 10
GROUP BY ALL
