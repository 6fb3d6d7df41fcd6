-- uses: fact_rows, dim_seller
SELECT seller_id, seller_state, count(*) AS total_orders,
       (20000 * sum(perfect_order_flag) + count(*)) // (2 * count(*)) / 100 AS perfect_order_pct
FROM fact_rows
JOIN dim_seller USING (seller_id)
GROUP BY ALL
ORDER BY total_orders DESC, seller_id, seller_state NULLS FIRST
LIMIT 20
