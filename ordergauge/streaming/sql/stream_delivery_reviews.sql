-- uses: reported_deliveries
SELECT change_id, d.order_id, delivered_at, review_id, review_score, review_creation_date
FROM reported_deliveries AS d
LEFT JOIN raw_order_reviews AS r
    ON r.order_id = d.order_id
   AND review_creation_date BETWEEN delivered_at::DATE AND delivered_at + INTERVAL 168 HOURS
