-- uses: fact_rows, dim_customer
SELECT customer_state, count(*) AS total_orders,
       (20000 * sum(on_time_flag) + count(*)) // (2 * count(*)) / 100 AS on_time_delivery_pct,
       (20000 * sum(satisfied_flag) + count(*)) // (2 * count(*)) / 100 AS satisfaction_pct,
       (20000 * sum(perfect_order_flag) + count(*)) // (2 * count(*)) / 100 AS perfect_order_pct
FROM fact_rows
JOIN dim_customer USING (customer_id)
GROUP BY ALL
