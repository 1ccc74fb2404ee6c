WITH lines AS (
    SELECT customer_id, dayofweek(order_date) AS weekday, 2 * pi() * epoch(order_date::TIME) / 86400 AS angle,
           nullif(regexp_extract(total::TEXT, '[1-9]'), '')::INT AS digit
    FROM purchase_log
), accounts AS (
    SELECT customer_id, abs(entropy(weekday)) AS weekdays, sqrt(avg(sin(angle)) ^ 2 + avg(cos(angle)) ^ 2) AS clock,
           count(*) AS n_lines, list(digit) FILTER (digit IS NOT NULL) AS digits
    FROM lines GROUP BY ALL
)
SELECT customer_id, weekdays AS order_date_weekday_entropy, clock AS order_date_clock_concentration,
       n_lines AS total_count,
       list_sum([abs(len([1 FOR own IN digits IF own = d]) / len(digits) - log10(1 + 1 / d)) FOR d IN range(1, 10)]) / 2
           AS total_benford_distance
FROM accounts
