-- uses: order_versions
SELECT *,
       coalesce(review_score >= 4, false)::INTEGER AS satisfied_flag,
       on_time_flag * satisfied_flag AS perfect_order_flag
FROM order_versions
JOIN raw_order_items USING (order_id)
LEFT JOIN raw_order_reviews USING (order_id)
