SELECT order_id, review_score, review_creation_date,
       coalesce(review_score >= 4, false)::INTEGER AS satisfied_flag,
       count(DISTINCT review_id) OVER (PARTITION BY order_id) AS distinct_reviews
FROM late_order_reviews
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY review_creation_date DESC NULLS LAST, loaded_at DESC, review_score DESC NULLS LAST) = 1
