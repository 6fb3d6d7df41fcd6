SELECT product_id, product_category_name FROM raw_products GROUP BY ALL
