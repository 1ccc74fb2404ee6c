-- uses: monthly_spend, log_months
WITH members AS (
    SELECT year_month, customer_id, list(months_left) OVER (PARTITION BY customer_id) AS memberships
    FROM monthly_spend JOIN log_months USING (year_month)
    WHERE total > 1000
)
SELECT year_month, count(customer_id) AS cohort_size,
       if(months_left >= 1, count(*) FILTER (list_contains(memberships, months_left - 1)), NULL) AS kept_next,
       if(months_left >= 3, count(*) FILTER (list_has_all(memberships, range(months_left - 3, months_left))), NULL)
           AS kept_four
FROM log_months LEFT JOIN members USING (year_month)
GROUP BY year_month, months_left
