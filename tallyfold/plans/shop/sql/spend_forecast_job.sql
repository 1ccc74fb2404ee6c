-- uses: weekly_spend_series, monthly_spend
WITH lines AS (
    SELECT customer_id, regr_slope(y, ds - DATE '2011-11-01') AS slope, regr_intercept(y,
           ds - DATE '2011-11-01') AS level
    FROM weekly_spend_series GROUP BY ALL
)
SELECT l.customer_id, slope, list_sum([level + slope * day FOR day IN range(1, 31)]) AS forecast,
       coalesce(total, 0)::DOUBLE AS actual, (coalesce(total, 0) >= 300)::INT AS label
FROM lines l
LEFT JOIN monthly_spend m ON m.customer_id = l.customer_id AND year_month = '2011-11'
