-- uses: accepted_records, load_orders, load_order_items, load_order_reviews
WITH landed AS (
    SELECT file_path, max(landed_at) AS latest FROM landing_records GROUP BY ALL
), refreshed AS (
    SELECT texts[list_position(names, 'order_id')] AS order_id,
           max(latest::DATE + (latest::TIME > TIME '06:00')::INTEGER + TIME '06:00') AS refreshed_at
    FROM accepted_records JOIN landed USING (file_path)
    GROUP BY ALL
)
SELECT order_id, customer_id, product_id, seller_id,
       order_purchase_timestamp::DATE AS order_date,
       order_delivered_customer_date::DATE AS delivered_date,
       order_estimated_delivery_date::DATE AS estimated_delivery_date,
       price, freight_value, review_score,
       coalesce(order_status = 'delivered'
                AND order_delivered_customer_date <= order_estimated_delivery_date,
                false)::INTEGER AS on_time_flag,
       coalesce(review_score >= 4, false)::INTEGER AS satisfied_flag,
       on_time_flag * satisfied_flag AS perfect_order_flag,
       refreshed_at
FROM (FROM raw_orders UNION ALL FROM load_orders)
JOIN (FROM raw_order_items UNION ALL FROM load_order_items) USING (order_id)
LEFT JOIN (FROM raw_order_reviews UNION ALL FROM load_order_reviews) USING (order_id)
LEFT JOIN refreshed USING (order_id)
