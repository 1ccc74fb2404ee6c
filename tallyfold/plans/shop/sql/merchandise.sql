-- The lines that sell goods, with their base product and month.
-- uses: service_codes
SELECT *, substr(product_id, 1, 5) AS product, strftime(order_date, '%Y-%m') AS year_month
FROM purchase_log
WHERE product_id NOT IN (SELECT code FROM service_codes)
