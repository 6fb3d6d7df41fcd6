-- uses: order_versions
SELECT * EXCLUDE (loaded_at),
       coalesce(review_score >= 4, false)::INTEGER AS satisfied_flag,
       on_time_flag * satisfied_flag AS perfect_order_flag
FROM order_versions
JOIN (FROM raw_order_items UNION ALL BY NAME FROM late_order_items) USING (order_id)
LEFT JOIN (FROM raw_order_reviews UNION ALL BY NAME FROM late_order_reviews) USING (order_id)
