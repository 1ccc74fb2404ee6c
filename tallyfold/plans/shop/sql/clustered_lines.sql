-- The lines that have a cluster.
-- uses: service_codes
WITH latest AS (
    SELECT * FROM product_clusters QUALIFY row_number() OVER (PARTITION BY prod_id ORDER BY row_no DESC) = 1
)
SELECT l.*, coalesce(s.code, c.prod_id) AS code, coalesce(s.cluster_id, c.cluster_id)::INT AS cluster_id
FROM purchase_log l
LEFT JOIN service_codes s ON s.code = l.product_id
LEFT JOIN latest c ON c.prod_id = substr(l.product_id, 1, 5)
WHERE coalesce(s.cluster_id, c.cluster_id) IS NOT NULL
