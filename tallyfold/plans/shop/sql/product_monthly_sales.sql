-- uses: merchandise
WITH monthly AS (
    SELECT product, year_month, sum(quantity)::BIGINT AS quantity, sum(total)::DOUBLE AS total FROM merchandise
    GROUP BY ALL
), overall AS (
    SELECT product, sum(quantity)::BIGINT AS overall_quantity, sum(total)::DOUBLE AS overall_total
    FROM merchandise GROUP BY ALL
)
SELECT * FROM monthly JOIN overall USING (product)
