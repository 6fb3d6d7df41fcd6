-- uses: fact_rows, dim_date, load_orders, load_order_items, load_order_reviews, load_customers
-- uses: load_sellers, load_products
WITH flagged AS (
    SELECT on_time_flag = 1 AS on_time, satisfied_flag = 1 AS satisfied FROM fact_rows
    UNION ALL
    SELECT order_status = 'delivered'
           AND order_delivered_customer_date <= order_estimated_delivery_date,
           review_score >= 4
    FROM load_orders
    JOIN (FROM raw_order_items UNION ALL FROM load_order_items) USING (order_id)
    LEFT JOIN (FROM raw_order_reviews UNION ALL FROM load_order_reviews) USING (order_id)
)
SELECT 'fact_orders' AS tbl,
       count(*) AS row_count,
       count(*) FILTER (on_time) AS on_time_rows,
       count(*) FILTER (satisfied) AS satisfied_rows,
       count(*) FILTER (on_time AND satisfied) AS perfect_rows
FROM flagged
UNION ALL BY NAME
SELECT 'dim_customer' AS tbl,
       count(DISTINCT [customer_id, customer_city, customer_state]) AS row_count
FROM (FROM raw_customers UNION ALL FROM load_customers)
UNION ALL BY NAME
SELECT 'dim_seller' AS tbl, count(DISTINCT [seller_id, seller_city, seller_state]) AS row_count
FROM (FROM raw_sellers UNION ALL FROM load_sellers)
UNION ALL BY NAME
SELECT 'dim_product' AS tbl, count(DISTINCT [product_id, product_category_name]) AS row_count
FROM (FROM raw_products UNION ALL FROM load_products)
UNION ALL BY NAME
SELECT 'dim_date' AS tbl, count(*) AS row_count FROM dim_date
