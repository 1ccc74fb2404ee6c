-- uses: merchandise
WITH products AS (
    SELECT product, last(description ORDER BY line_no) AS description, sum(quantity) AS quantity, sum(total) AS total
    FROM merchandise GROUP BY ALL
), ranked AS (
    SELECT 'total' AS measure, row_number() OVER (ORDER BY total DESC, product) AS rank, * FROM products
    UNION ALL
    SELECT 'quantity', row_number() OVER (ORDER BY quantity DESC, product), * FROM products
)
SELECT measure, rank::INT AS rank, product, description, quantity::BIGINT AS quantity, total::DOUBLE AS total
FROM ranked
WHERE rank <= 10
