-- uses: orders_merge_changes
SELECT order_id,
       min(order_estimated_delivery_date) AS promised_at,
       (clock::DATE - promised_at::DATE)::INTEGER AS days_overdue
FROM (SELECT *, (SELECT max(changed_at) FROM order_changes) AS clock FROM orders_merge_changes)
WHERE order_id IS NOT NULL
  AND order_delivered_customer_date IS NULL
  AND coalesce(order_status, '') NOT IN ('delivered', 'canceled', 'unavailable')
  AND order_estimated_delivery_date < clock
GROUP BY order_id, clock
