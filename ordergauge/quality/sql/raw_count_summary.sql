SELECT unnest(['orders', 'order_items', 'customers',
               'sellers', 'products', 'order_reviews']) AS tbl,
       unnest([(SELECT count(*) FROM raw_orders),
               (SELECT count(*) FROM raw_order_items),
               (SELECT count(*) FROM raw_customers),
               (SELECT count(*) FROM raw_sellers),
               (SELECT count(*) FROM raw_products),
               (SELECT count(*) FROM raw_order_reviews)]) AS row_count
