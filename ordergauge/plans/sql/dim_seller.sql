SELECT seller_id, seller_city, seller_state FROM raw_sellers GROUP BY ALL
