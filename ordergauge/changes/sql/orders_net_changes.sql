WITH placed AS (
    SELECT *,
           change_id = min(change_id) OVER (PARTITION BY order_id) AS is_first,
           change_id = max(change_id) OVER (PARTITION BY order_id) AS is_last
    FROM order_changes
    WHERE order_id IS NOT NULL
), old_rows AS (
    SELECT COLUMNS('^(order|customer)_') FROM placed WHERE is_first AND change_action = 'DELETE'
), new_rows AS (
    SELECT COLUMNS('^(order|customer)_') FROM placed WHERE is_last AND change_action <> 'DELETE'
)
SELECT if(order_id IN (SELECT order_id FROM new_rows), 'update_before', 'delete') AS change_type, *
FROM (FROM old_rows EXCEPT FROM new_rows)
UNION ALL
SELECT if(order_id IN (SELECT order_id FROM old_rows), 'update_after', 'insert'), *
FROM (FROM new_rows EXCEPT FROM old_rows)
