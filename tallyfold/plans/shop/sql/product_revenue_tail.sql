-- uses: merchandise
WITH products AS (SELECT sum(total) AS revenue FROM merchandise GROUP BY product)
SELECT cutoff, (SELECT count(*) FROM products WHERE revenue > cutoff) AS n_products,
       (SELECT max(revenue)::DOUBLE FROM products) AS top_revenue
FROM unnest([0, 1, 10, 100, 1000, 10000, 100000, 1000000]) cutoffs(cutoff)
