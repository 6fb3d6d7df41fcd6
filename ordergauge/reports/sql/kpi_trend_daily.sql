-- uses: fact_rows, dim_date
WITH days AS (
    SELECT date_key,
           count(*) FILTER (order_date = date_key) AS n,
           count(*) FILTER (order_date = date_key AND perfect_order_flag = 1) AS perfect,
           count(order_date) AS n_28d,
           count(*) FILTER (perfect_order_flag = 1) AS perfect_28d
    FROM dim_date
    LEFT JOIN (FROM fact_rows WHERE order_date IN (SELECT date_key FROM dim_date))
        ON order_date BETWEEN date_key - 27 AND date_key
    GROUP BY ALL
)
SELECT date_key,
       n AS total_orders,
       (20000 * perfect + n) // nullif(2 * n, 0) / 100 AS perfect_order_pct,
       n_28d AS total_orders_28d,
       (20000 * perfect_28d + n_28d) // nullif(2 * n_28d, 0) / 100 AS perfect_order_pct_28d
FROM days
