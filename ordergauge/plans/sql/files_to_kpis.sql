-- uses: load_orders, load_order_items, load_order_reviews
WITH flagged AS (
    SELECT coalesce(order_status = 'delivered'
                    AND order_delivered_customer_date <= order_estimated_delivery_date,
                    false)::INTEGER AS on_time_flag,
           coalesce(review_score >= 4, false)::INTEGER AS satisfied_flag,
           on_time_flag * satisfied_flag AS perfect_order_flag
    FROM load_orders
    JOIN load_order_items USING (order_id)
    LEFT JOIN load_order_reviews USING (order_id)
)
SELECT count(*) AS fact_rows,
       (20000 * sum(on_time_flag) + count(*)) // (2 * count(*)) / 100 AS on_time_delivery_pct,
       (20000 * sum(satisfied_flag) + count(*)) // (2 * count(*)) / 100 AS satisfaction_pct,
       (20000 * sum(perfect_order_flag) + count(*)) // (2 * count(*)) / 100 AS perfect_order_pct
FROM flagged
