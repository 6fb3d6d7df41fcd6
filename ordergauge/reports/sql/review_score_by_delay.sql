SELECT (order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INTEGER
           AS days_late,
       count(*) AS reviews,
       avg(review_score) AS mean_score,
       (20000 * count(*) FILTER (review_score >= 4) + count(*)) // (2 * count(*)) / 100
           AS satisfaction_pct
FROM raw_orders
JOIN raw_order_reviews USING (order_id)
WHERE order_status = 'delivered' AND days_late IS NOT NULL AND review_score IS NOT NULL
GROUP BY ALL
