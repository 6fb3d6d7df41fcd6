-- uses: fact_rows, dim_seller, dim_product, dim_date
WITH shown(visual, label, passed) AS (
    SELECT 'card', 'on_time', on_time_flag FROM fact_rows
    UNION ALL SELECT 'card', 'satisfied', satisfied_flag FROM fact_rows
    UNION ALL SELECT 'card', 'perfect', perfect_order_flag FROM fact_rows
    UNION ALL SELECT 'seller_state', seller_state, perfect_order_flag
              FROM fact_rows JOIN dim_seller USING (seller_id)
    UNION ALL SELECT 'category', product_category_name, on_time_flag
              FROM fact_rows JOIN dim_product USING (product_id)
    UNION ALL SELECT 'month', strftime(date_key, '%Y-%m'), perfect_order_flag
              FROM fact_rows JOIN dim_date ON date_key = order_date
)
SELECT visual, label, count(*) AS total_orders,
       (20000 * sum(passed) + count(*)) // (2 * count(*)) / 100 AS pct
FROM shown
GROUP BY ALL
