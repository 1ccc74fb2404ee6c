-- uses: monthly_spend, log_months
WITH known AS (
    SELECT DISTINCT m.year_month, s.customer_id FROM log_months m JOIN monthly_spend s ON s.year_month < m.year_month
)
SELECT year_month, customer_id, coalesce(total, 0)::DOUBLE AS total, (coalesce(total, 0) > 300)::INT AS label
FROM known LEFT JOIN monthly_spend USING (year_month, customer_id)
