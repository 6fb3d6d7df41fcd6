WITH keyed AS (
    SELECT 'order_items' AS tbl, order_id AS key_value, order_item_id,
           count(*) AS row_count, count(DISTINCT t) AS versions
    FROM raw_order_items AS t WHERE order_item_id IS NOT NULL GROUP BY order_id, order_item_id
    UNION ALL SELECT 'orders', order_id, NULL, count(*), count(DISTINCT t)
              FROM raw_orders AS t GROUP BY order_id
    UNION ALL SELECT 'order_reviews', order_id, NULL, count(*), count(DISTINCT t)
              FROM raw_order_reviews AS t GROUP BY order_id
    UNION ALL SELECT 'customers', customer_id, NULL, count(*), count(DISTINCT t)
              FROM raw_customers AS t GROUP BY customer_id
    UNION ALL SELECT 'sellers', seller_id, NULL, count(*), count(DISTINCT t)
              FROM raw_sellers AS t GROUP BY seller_id
    UNION ALL SELECT 'products', product_id, NULL, count(*), count(DISTINCT t)
              FROM raw_products AS t GROUP BY product_id
)
SELECT * FROM keyed WHERE key_value IS NOT NULL AND row_count > 1
