-- The stored predictions, each once, with their label and whether they can be judged.
-- uses: monthly_spend
SELECT s.*, (coalesce(m.total, 0) > 300)::INT AS label,
       coalesce(NOT isnan(probability) AND first_month < s.year_month, false) AS used
FROM (SELECT DISTINCT * FROM spend_scores) s
LEFT JOIN monthly_spend m USING (customer_id, year_month)
LEFT JOIN (SELECT customer_id, min(year_month) AS first_month FROM monthly_spend GROUP BY ALL) USING (customer_id)
