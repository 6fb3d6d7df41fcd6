-- uses: fact_rows
SELECT order_id, customer_id, product_id, seller_id,
       order_date, delivered_date, estimated_delivery_date,
       price, freight_value, review_score, on_time_flag, satisfied_flag, perfect_order_flag
FROM fact_rows
