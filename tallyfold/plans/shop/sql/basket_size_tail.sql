-- uses: order_baskets
SELECT cutoff::INT AS cutoff, (SELECT count(*) FROM order_baskets WHERE basket_size > cutoff) AS n_baskets,
       (SELECT max(basket_size) FROM order_baskets) AS largest_size
FROM range(0, 501, 50) cutoffs(cutoff)
