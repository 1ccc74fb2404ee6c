-- uses: monthly_spend
WITH spends AS (
    SELECT year_month, (total * 100)::HUGEINT AS cents FROM monthly_spend
), bins AS (
    SELECT year_month, min(cents) AS lo, max(cents) AS hi, unnest(range(10))::INT AS bin FROM spends GROUP BY year_month
)
SELECT year_month, bin, (10 * lo + bin * (hi - lo)) / 1000 AS lower_edge,
       (10 * lo + (bin + 1) * (hi - lo)) / 1000 AS upper_edge,
       count(*) FILTER (bin = if(cents = hi, 9, 10 * (cents - lo) // (hi - lo))) AS n_customers
FROM bins JOIN spends USING (year_month)
GROUP BY ALL
