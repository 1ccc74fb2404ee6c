WITH logged AS (
    SELECT customer_id FROM purchase_log WHERE customer_id IS NOT NULL
), listed AS (
    SELECT customer_id FROM spend_scores WHERE kind = 'template'
)
SELECT customer_id, 'log_only' AS side FROM (FROM logged EXCEPT FROM listed)
UNION ALL
SELECT customer_id, 'template_only' FROM (FROM listed EXCEPT FROM logged)
