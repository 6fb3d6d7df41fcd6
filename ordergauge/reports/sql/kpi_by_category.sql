-- uses: fact_rows, dim_product
SELECT product_category_name, count(*) AS total_orders,
       (20000 * sum(on_time_flag) + count(*)) // (2 * count(*)) / 100 AS on_time_pct
FROM fact_rows
JOIN dim_product USING (product_id)
GROUP BY ALL
ORDER BY total_orders DESC, product_category_name NULLS FIRST
