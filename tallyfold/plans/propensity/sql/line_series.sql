-- The lines of the 6 and the 22 months before 2011-12, with their running sums and differences in that window.
WITH lines AS (
    SELECT *, floor(epoch(order_date))::BIGINT AS order_ts, if(customer_id IS NULL, NULL, 1) AS known
    FROM purchase_log, unnest([6, 22]) windows(months_back)
    WHERE order_date > TIMESTAMP '2011-12-01' - to_months(months_back) AND order_date < TIMESTAMP '2011-12-01'
)
SELECT *,
       known * sum(total) OVER by_customer AS cumsum_total_by_cust_id,
       known * sum(quantity) OVER by_customer AS cumsum_quantity_by_cust_id,
       known * sum(price) OVER by_customer AS cumsum_price_by_cust_id,
       sum(total) OVER by_product AS cumsum_total_by_prod_id,
       sum(quantity) OVER by_product AS cumsum_quantity_by_prod_id,
       sum(price) OVER by_product AS cumsum_price_by_prod_id,
       sum(total) OVER by_order AS cumsum_total_by_order_id,
       sum(quantity) OVER by_order AS cumsum_quantity_by_order_id,
       sum(price) OVER by_order AS cumsum_price_by_order_id,
       known * (order_ts - lag(order_ts) OVER by_customer) AS order_ts_diff,
       known * (quantity - lag(quantity) OVER by_customer) AS quantity_diff,
       known * (price::DECIMAL(28, 2) - lag(price) OVER by_customer) AS price_diff,
       known * (total::DECIMAL(28, 2) - lag(total) OVER by_customer) AS total_diff
FROM lines
WINDOW by_customer AS (PARTITION BY months_back, customer_id ORDER BY line_no),
       by_product AS (PARTITION BY months_back, product_id ORDER BY line_no),
       by_order AS (PARTITION BY months_back, order_id ORDER BY line_no)
