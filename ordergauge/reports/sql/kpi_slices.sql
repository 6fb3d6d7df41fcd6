-- uses: fact_rows, dim_seller, dim_product
SELECT grouping(seller_state) = 1 AS all_states,
       grouping(product_category_name) = 1 AS all_categories,
       grouping(order_month) = 1 AS all_months,
       seller_state, product_category_name, order_month, count(*) AS total_orders,
       (20000 * sum(on_time_flag) + count(*)) // (2 * count(*)) / 100 AS on_time_delivery_pct,
       (20000 * sum(satisfied_flag) + count(*)) // (2 * count(*)) / 100 AS satisfaction_pct,
       (20000 * sum(perfect_order_flag) + count(*)) // (2 * count(*)) / 100 AS perfect_order_pct
FROM fact_rows
LEFT JOIN dim_seller USING (seller_id)
LEFT JOIN dim_product USING (product_id)
GROUP BY CUBE (seller_state, product_category_name, order_month)
HAVING count(*) > 0
