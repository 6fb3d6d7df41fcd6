WITH steps AS (
    SELECT *,
           change_action = 'DELETE' AS deletes,
           (customer_id, order_status, order_purchase_timestamp, order_approved_at,
            order_delivered_carrier_date, order_delivered_customer_date,
            order_estimated_delivery_date) AS content
    FROM order_changes
    WHERE order_id IS NOT NULL
), judged AS (
    SELECT change_id, order_id,
           is_update AND if(deletes,
                            lead(is_update AND NOT deletes) OVER own,
                            lag(is_update AND deletes) OVER own) IS NOT TRUE AS unpaired_update,
           NOT deletes AND NOT lag(deletes) OVER own AS repeated_insert,
           deletes AND NOT lag(deletes) OVER own
               AND content IS DISTINCT FROM lag(content) OVER own AS stale_delete,
           changed_at < lag(changed_at) OVER own AS clock_reversal
    FROM steps
    WINDOW own AS (PARTITION BY order_id ORDER BY change_id)
)
SELECT change_id, order_id, fault
FROM judged
UNPIVOT (applies FOR fault IN (unpaired_update, repeated_insert, stale_delete, clock_reversal))
WHERE applies
