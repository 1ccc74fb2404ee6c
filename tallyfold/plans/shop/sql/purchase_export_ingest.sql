WITH split AS (
    SELECT export_no,
           list_transform(
               regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
               lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
           ) AS f
    FROM purchase_exports
), typed AS (
    SELECT export_no, TRY_CAST(f[1] AS BIGINT) AS line_no, f[2] AS order_id, f[3] AS product_id, f[4] AS description,
           TRY_CAST(f[5] AS BIGINT) AS quantity, TRY_CAST(f[6] AS TIMESTAMP) AS order_date,
           TRY_CAST(f[7] AS DECIMAL(18, 2)) AS price, TRY_CAST(f[8] AS BIGINT) AS customer_id,
           TRY_CAST(f[9] AS DECIMAL(18, 2)) AS total, f
    FROM split
    WHERE len(f) = 9
      AND regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[5], '-?[0-9]+')
      AND regexp_full_match(coalesce(f[8], '0'), '-?[0-9]+')
      AND regexp_full_match(f[7], '-?[0-9]+(\.[0-9]{1,2})?') AND regexp_full_match(f[9], '-?[0-9]+(\.[0-9]{1,2})?')
)
SELECT * EXCLUDE (f)
FROM typed
WHERE line_no IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
  AND price IS NOT NULL AND total IS NOT NULL AND (customer_id IS NULL) = (f[8] IS NULL)
  AND year(order_date) > 0 AND strftime(order_date, '%Y-%m-%d %H:%M:%S') = f[6]
