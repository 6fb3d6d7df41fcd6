WITH spans AS (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS order_month,
           order_approved_at - order_purchase_timestamp AS approval,
           order_delivered_carrier_date - order_approved_at AS handover,
           order_delivered_customer_date - order_delivered_carrier_date AS transit,
           order_delivered_customer_date - order_purchase_timestamp AS total
    FROM raw_orders
), ranked AS (
    SELECT order_month, stage, epoch(span) / 3600 AS hours,
           count(*) OVER (PARTITION BY order_month, stage ORDER BY span) AS reached,
           count(*) OVER (PARTITION BY order_month, stage) AS n
    FROM (UNPIVOT spans ON approval, handover, transit, total INTO NAME stage VALUE span)
    WHERE epoch(span) >= 0
)
SELECT order_month, stage, count(*) AS durations, avg(hours) AS mean_hours,
       min(hours) FILTER (100 * reached >= 50 * n) AS p50_hours,
       min(hours) FILTER (100 * reached >= 90 * n) AS p90_hours
FROM ranked
GROUP BY ALL
