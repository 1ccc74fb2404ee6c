-- uses: line_series
SELECT line_no,
       cumsum_total_by_cust_id::DOUBLE AS cumsum_total_by_cust_id,
       cumsum_quantity_by_cust_id::BIGINT AS cumsum_quantity_by_cust_id,
       cumsum_price_by_cust_id::DOUBLE AS cumsum_price_by_cust_id,
       cumsum_total_by_prod_id::DOUBLE AS cumsum_total_by_prod_id,
       cumsum_quantity_by_prod_id::BIGINT AS cumsum_quantity_by_prod_id,
       cumsum_price_by_prod_id::DOUBLE AS cumsum_price_by_prod_id,
       cumsum_total_by_order_id::DOUBLE AS cumsum_total_by_order_id,
       cumsum_quantity_by_order_id::BIGINT AS cumsum_quantity_by_order_id,
       cumsum_price_by_order_id::DOUBLE AS cumsum_price_by_order_id,
       order_ts_diff, quantity_diff, price_diff::DOUBLE AS price_diff, total_diff::DOUBLE AS total_diff
FROM line_series
WHERE months_back = 22
