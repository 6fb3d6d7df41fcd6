WITH orphans(check_name, key_value) AS (
    SELECT 'item_without_order', order_id
    FROM raw_order_items ANTI JOIN raw_orders USING (order_id)
    UNION ALL SELECT 'order_without_item', order_id
              FROM raw_orders ANTI JOIN raw_order_items USING (order_id)
    UNION ALL SELECT 'review_without_order', order_id
              FROM raw_order_reviews ANTI JOIN raw_orders USING (order_id)
    UNION ALL SELECT 'order_without_customer', customer_id
              FROM raw_orders ANTI JOIN raw_customers USING (customer_id)
    UNION ALL SELECT 'item_without_seller', seller_id
              FROM raw_order_items ANTI JOIN raw_sellers USING (seller_id)
    UNION ALL SELECT 'item_without_product', product_id
              FROM raw_order_items ANTI JOIN raw_products USING (product_id)
)
SELECT check_name, key_value, count(*) AS row_count FROM orphans GROUP BY ALL
