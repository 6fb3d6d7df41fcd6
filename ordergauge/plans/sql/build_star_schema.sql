-- uses: fact_rows, dim_customer, dim_seller, dim_product, dim_date
SELECT 'fact_orders' AS tbl,
       count(*) AS row_count,
       count(*) FILTER (on_time_flag = 1) AS on_time_rows,
       count(*) FILTER (satisfied_flag = 1) AS satisfied_rows,
       count(*) FILTER (perfect_order_flag = 1) AS perfect_rows
FROM fact_rows
UNION ALL SELECT 'dim_customer', count(*), NULL, NULL, NULL FROM dim_customer
UNION ALL SELECT 'dim_seller', count(*), NULL, NULL, NULL FROM dim_seller
UNION ALL SELECT 'dim_product', count(*), NULL, NULL, NULL FROM dim_product
UNION ALL SELECT 'dim_date', count(*), NULL, NULL, NULL FROM dim_date
