-- uses: monthly_spend
WITH open_months AS (
    SELECT DISTINCT date_trunc('month', order_date) AS first_day FROM purchase_log WHERE order_date < '2011-12-01'
), walked AS (
    SELECT strftime(first_day, '%Y-%m') AS year_month
    FROM open_months
    QUALIFY row_number() OVER (ORDER BY first_day DESC) = date_diff('month', first_day, TIMESTAMP '2011-12-01')
)
SELECT customer_id, (count(*) FILTER (total > 300 AND year_month IN (SELECT * FROM walked)))::INT AS n_months
FROM monthly_spend
WHERE year_month < '2011-12'
GROUP BY customer_id
