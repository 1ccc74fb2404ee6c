-- uses: monthly_spend, log_months
WITH top AS (
    SELECT *, (row_number() OVER (PARTITION BY year_month ORDER BY total DESC, customer_id))::INT AS rank
    FROM monthly_spend JOIN log_months USING (year_month)
    QUALIFY rank <= 200
)
SELECT t.year_month, t.rank, t.customer_id, t.total::DOUBLE AS total,
       CASE WHEN t.months_left > 0 THEN later.rank IS NOT NULL END AS stays
FROM top t
LEFT JOIN top later ON later.customer_id = t.customer_id AND later.months_left = t.months_left - 1
