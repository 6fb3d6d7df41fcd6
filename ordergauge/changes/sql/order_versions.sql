-- uses: orders_merge_changes
SELECT *,
       order_purchase_timestamp::DATE AS order_date,
       order_delivered_customer_date::DATE AS delivered_date,
       order_estimated_delivery_date::DATE AS estimated_delivery_date,
       coalesce(order_status = 'delivered'
                AND order_delivered_customer_date <= order_estimated_delivery_date,
                false)::INTEGER AS on_time_flag
FROM (SELECT *, 'stored' AS origin FROM raw_orders
      UNION ALL BY NAME SELECT *, 'change' AS origin FROM order_changes
      UNION ALL BY NAME SELECT *, 'merged' AS origin FROM orders_merge_changes)
