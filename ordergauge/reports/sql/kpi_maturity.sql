-- uses: last_trading_day
WITH aged AS (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS order_month,
           age_days,
           order_purchase_timestamp::DATE + age_days AS today,
           today <= (SELECT as_of FROM last_trading_day) AS mature,
           order_status = 'delivered'
               AND order_delivered_customer_date <= order_estimated_delivery_date
               AND order_delivered_customer_date::DATE <= today AS punctual,
           review_score >= 4 AND review_creation_date::DATE <= today AS pleased
    FROM (SELECT *, unnest([7, 14, 30, 60]) AS age_days FROM raw_orders)
    JOIN raw_order_items USING (order_id)
    LEFT JOIN raw_order_reviews USING (order_id)
    WHERE order_purchase_timestamp IS NOT NULL
), counted AS (
    SELECT order_month, age_days,
           count(*) FILTER (mature) AS n,
           count(*) FILTER (NOT mature) AS immature_rows,
           count(*) FILTER (mature AND punctual) AS on_time,
           count(*) FILTER (mature AND pleased) AS satisfied,
           count(*) FILTER (mature AND punctual AND pleased) AS perfect
    FROM aged
    GROUP BY ALL
)
SELECT order_month, age_days, n AS total_orders, immature_rows,
       (20000 * on_time + n) // nullif(2 * n, 0) / 100 AS on_time_delivery_pct,
       (20000 * satisfied + n) // nullif(2 * n, 0) / 100 AS satisfaction_pct,
       (20000 * perfect + n) // nullif(2 * n, 0) / 100 AS perfect_order_pct
FROM counted
