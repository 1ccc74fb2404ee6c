-- uses: customer_activity
WITH banded AS (
    SELECT year_month, customer_id, count_m, sum_m::DOUBLE AS sum_m, mean_m,
           ['minus', 'very low', 'low', 'middle-low', 'middle', 'middle-high', 'almost', 'high', 'higgh', 'hiigh',
            'veeery high', 'very high', 'very hiigh', 'super high', 'epic high'][edges_passed + 1] AS band
    FROM customer_activity
)
SELECT *, (dense_rank() OVER (ORDER BY band) - 1)::INT AS mean_cat FROM banded
