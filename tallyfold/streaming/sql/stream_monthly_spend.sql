-- uses: monthly_spend
SELECT customer_id, year_month, n_lines, quantity, total::DOUBLE AS total, total > 300 AS over_300 FROM monthly_spend
