SELECT o.*,
       i.* EXCLUDE (order_id),
       r.review_score,
       order_purchase_timestamp::DATE AS order_date,
       date_trunc('month', order_purchase_timestamp)::DATE AS order_month,
       order_delivered_customer_date::DATE AS delivered_date,
       order_estimated_delivery_date::DATE AS estimated_delivery_date,
       coalesce(order_status = 'delivered'
                AND order_delivered_customer_date <= order_estimated_delivery_date,
                false)::INTEGER AS on_time_flag,
       coalesce(review_score >= 4, false)::INTEGER AS satisfied_flag,
       on_time_flag * satisfied_flag AS perfect_order_flag
FROM raw_orders AS o
JOIN raw_order_items AS i USING (order_id)
LEFT JOIN raw_order_reviews AS r USING (order_id)
