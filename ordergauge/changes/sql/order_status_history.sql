WITH steps AS (
    SELECT *, if(change_action = 'DELETE', NULL, [order_status]) AS state
    FROM order_changes
    WHERE order_id IS NOT NULL AND NOT (change_action = 'DELETE' AND is_update)
), turns AS (
    SELECT * FROM steps
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY order_id ORDER BY change_id)
)
SELECT change_id, order_id, order_status, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY order_id ORDER BY change_id) AS valid_to
FROM turns
QUALIFY state IS NOT NULL
