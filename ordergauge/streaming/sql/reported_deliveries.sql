SELECT change_id, order_id,
       order_delivered_customer_date AS delivered_at, order_estimated_delivery_date AS promised_at
FROM order_changes
WHERE change_action <> 'DELETE' AND order_status = 'delivered'
  AND order_id IS NOT NULL AND order_delivered_customer_date IS NOT NULL
