SELECT * FROM raw_orders ANTI JOIN order_changes USING (order_id)
UNION ALL
SELECT COLUMNS('^(order|customer)_')
FROM order_changes
WHERE order_id IS NOT NULL
QUALIFY change_id = max(change_id) OVER (PARTITION BY order_id) AND change_action <> 'DELETE'
