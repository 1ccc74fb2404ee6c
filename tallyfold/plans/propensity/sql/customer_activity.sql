-- For the train and the test month: each known customer's ten months before it, and their label in it.
-- uses: monthly_spend
WITH summed AS (
    SELECT target, customer_id,
           (count(*) FILTER (year_month >= since AND year_month < target))::INT AS count_m,
           coalesce(sum(total) FILTER (year_month >= since AND year_month < target), 0) AS sum_m,
           coalesce(sum(total) FILTER (year_month = target), 0) AS total
    FROM monthly_spend, (VALUES ('2011-11', '2011-01'), ('2011-12', '2011-02')) targets(target, since)
    GROUP BY target, customer_id
    HAVING min(year_month) < target
)
SELECT target AS year_month, customer_id, count_m, sum_m, sum_m::DOUBLE / greatest(count_m, 1) AS mean_m,
       len([edge FOR edge IN [0, 20, 40, 70, 100, 150, 200, 250, 270, 300, 325, 350, 500, 1000]
            IF edge * greatest(count_m, 1) <= sum_m])::INT AS edges_passed,
       total, (total > 300)::INT AS label
FROM summed
