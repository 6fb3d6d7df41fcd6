-- uses: fact_rows
SELECT order_date, seller_id, product_id,
       count(*) AS fact_rows,
       count(*) FILTER (on_time_flag = 1) AS on_time_rows,
       count(*) FILTER (satisfied_flag = 1) AS satisfied_rows,
       count(*) FILTER (perfect_order_flag = 1) AS perfect_rows
FROM fact_rows
GROUP BY ALL
