-- uses: fact_rows
SELECT order_id, customer_id, product_id, seller_id,
       order_status, order_purchase_timestamp, order_delivered_customer_date,
       price, freight_value, review_score, on_time_flag, satisfied_flag, perfect_order_flag
FROM fact_rows
