-- uses: fact_rows, dim_customer, dim_seller, dim_product, dim_date
SELECT order_id, order_date, day_of_week,
       customer_id, customer_city, customer_state,
       seller_id, seller_city, seller_state,
       product_id, product_category_name,
       price, freight_value, review_score, on_time_flag, satisfied_flag, perfect_order_flag
FROM fact_rows
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_seller USING (seller_id)
LEFT JOIN dim_product USING (product_id)
LEFT JOIN dim_date ON date_key = order_date
