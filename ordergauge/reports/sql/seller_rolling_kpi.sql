-- uses: fact_rows
WITH pooled AS (
    SELECT DISTINCT seller_id, order_date,
           count(*) OVER recent AS n,
           sum(on_time_flag) OVER recent AS on_time,
           sum(satisfied_flag) OVER recent AS satisfied,
           sum(perfect_order_flag) OVER recent AS perfect
    FROM fact_rows
    WHERE seller_id IS NOT NULL AND order_date IS NOT NULL
    WINDOW recent AS (
        PARTITION BY seller_id ORDER BY order_date
        RANGE BETWEEN INTERVAL 89 DAYS PRECEDING AND CURRENT ROW)
)
SELECT seller_id, order_date, n AS total_orders,
       (20000 * on_time + n) // (2 * n) / 100 AS on_time_delivery_pct,
       (20000 * satisfied + n) // (2 * n) / 100 AS satisfaction_pct,
       (20000 * perfect + n) // (2 * n) / 100 AS perfect_order_pct
FROM pooled
