-- uses: merchandise
WITH counted AS (
    SELECT anchor, product AS item, count(*) AS n_lines
    FROM (SELECT DISTINCT order_id, product AS anchor FROM merchandise)
    JOIN merchandise USING (order_id)
    GROUP BY ALL
)
SELECT anchor, (row_number() OVER (PARTITION BY anchor ORDER BY n_lines DESC, item))::INT AS rank, item, n_lines
FROM counted
QUALIFY rank <= 30
