-- uses: last_purchase_recency
WITH bins AS (
    SELECT label, min(days_from_origin) AS lo, max(days_from_origin) AS hi, unnest(range(10))::INT AS bin
    FROM last_purchase_recency GROUP BY label
)
SELECT label, bin, lo + bin * (hi - lo) / 10 AS lower_edge, lo + (bin + 1) * (hi - lo) / 10 AS upper_edge,
       count(*) FILTER (bin = if(days_from_origin = hi, 9, 10 * (days_from_origin - lo) // (hi - lo))) AS n_customers
FROM bins JOIN last_purchase_recency USING (label)
GROUP BY ALL
