-- uses: purchase_export_ingest
SELECT *
FROM (FROM purchase_log UNION ALL BY NAME FROM purchase_export_ingest)
QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY export_no DESC NULLS LAST) = 1
