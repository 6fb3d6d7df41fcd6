-- uses: dim_customer, last_trading_day
WITH promised AS (
    SELECT *,
           order_estimated_delivery_date::DATE <= as_of AS due,
           order_delivered_customer_date IS NULL AS open
    FROM (SELECT *, (SELECT as_of FROM last_trading_day) AS as_of FROM raw_orders)
    WHERE order_estimated_delivery_date IS NOT NULL
      AND if(order_delivered_customer_date IS NULL,
             coalesce(order_status, '') NOT IN ('delivered', 'canceled', 'unavailable'),
             order_status = 'delivered')
), weekly AS (
    SELECT customer_state,
           date_trunc('week', order_estimated_delivery_date)::DATE AS promise_week,
           coalesce(promise_week + 6 <= as_of, false) AS week_is_over,
           count(*) FILTER (due) AS n,
           count(*) FILTER (due AND open) AS overdue_orders,
           count(*) FILTER (
               due AND (open OR order_delivered_customer_date > order_estimated_delivery_date)
           ) AS late
    FROM promised
    JOIN dim_customer USING (customer_id)
    GROUP BY ALL
), compared AS (
    SELECT this.*, sum(past.n) AS usual_n, sum(past.late) AS usual_late
    FROM weekly AS this
    LEFT JOIN weekly AS past
        ON past.customer_state IS NOT DISTINCT FROM this.customer_state
       AND past.promise_week BETWEEN this.promise_week - 56 AND this.promise_week - 7
    GROUP BY ALL
)
SELECT customer_state, promise_week, week_is_over, n AS due_orders, overdue_orders,
       (20000 * late + n) // nullif(2 * n, 0) / 100 AS late_pct,
       (20000 * usual_late + usual_n) // nullif(2 * usual_n, 0) / 100 AS usual_late_pct,
       CASE WHEN n > 0 AND usual_n > 0 AND p > 0 AND p < 1
            THEN (late / n - usual_late / usual_n) / sqrt(p * (1 - p) * (1 / n + 1 / usual_n))
       END AS z_score,
       CASE WHEN z_score IS NULL OR round(z_score, 9) <= 3 OR late < 2 THEN false
            WHEN late > 100 THEN true
            ELSE 1 - list_sum([exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1)
                                   + k * ln(p) + (n - k) * ln(1 - p)) FOR k IN range(late)])
                 < 0.001349898
       END AS alert
FROM (SELECT *, (late + usual_late) / nullif(n + usual_n, 0) AS p FROM compared)
