WITH latest AS (
    SELECT order_id, review_score
    FROM raw_order_reviews
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY review_creation_date DESC NULLS LAST, review_score DESC NULLS LAST) = 1
)
SELECT order_id, order_item_id, customer_id, product_id, seller_id,
       order_status, order_purchase_timestamp, order_delivered_customer_date,
       price, freight_value, review_score,
       coalesce(order_status = 'delivered'
                AND order_delivered_customer_date <= order_estimated_delivery_date,
                false)::INTEGER AS on_time_flag,
       coalesce(review_score >= 4, false)::INTEGER AS satisfied_flag,
       on_time_flag * satisfied_flag AS perfect_order_flag
FROM raw_orders
JOIN raw_order_items USING (order_id)
LEFT JOIN latest USING (order_id)
