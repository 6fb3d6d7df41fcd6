SELECT customer_id, customer_city, customer_state FROM raw_customers GROUP BY ALL
