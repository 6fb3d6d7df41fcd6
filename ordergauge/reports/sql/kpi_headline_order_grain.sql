-- uses: fact_rows
SELECT count(*) AS total_orders,
       (20000 * sum(on_time_flag) + count(*)) // (2 * count(*)) / 100 AS on_time_delivery_pct,
       (20000 * sum(satisfied_flag) + count(*)) // (2 * count(*)) / 100 AS satisfaction_pct,
       (20000 * sum(perfect_order_flag) + count(*)) // (2 * count(*)) / 100 AS perfect_order_pct
FROM (SELECT order_id, max(COLUMNS('.*_flag')) FROM fact_rows GROUP BY order_id)
