-- uses: version_rows, dim_seller
SELECT seller_state,
       sum(weight)::BIGINT AS total_orders,
       sum(weight * on_time_flag)::BIGINT AS on_time_rows,
       sum(weight * satisfied_flag)::BIGINT AS satisfied_rows,
       sum(weight * perfect_order_flag)::BIGINT AS perfect_rows
FROM (SELECT *, if(change_action = 'DELETE', -1, 1) AS weight FROM version_rows)
JOIN dim_seller USING (seller_id)
WHERE origin IN ('stored', 'change')
GROUP BY ALL
HAVING sum(weight) <> 0
