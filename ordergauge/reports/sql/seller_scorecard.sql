-- uses: fact_rows
WITH handed AS (
    SELECT *, coalesce(order_delivered_carrier_date > shipping_limit_date, false)::INTEGER AS late
    FROM fact_rows
    WHERE seller_id IS NOT NULL
)
SELECT seller_id, count(*) AS total_orders, count(DISTINCT order_id) AS distinct_orders,
       (20000 * sum(on_time_flag) + count(*)) // (2 * count(*)) / 100 AS on_time_delivery_pct,
       (20000 * sum(satisfied_flag) + count(*)) // (2 * count(*)) / 100 AS satisfaction_pct,
       (20000 * sum(perfect_order_flag) + count(*)) // (2 * count(*)) / 100 AS perfect_order_pct,
       (20000 * sum(late) + count(*)) // (2 * count(*)) / 100 AS late_handover_pct,
       rank() OVER (ORDER BY perfect_order_pct DESC) AS perfect_rank
FROM handed
GROUP BY seller_id
