WITH tested AS (
    SELECT order_id,
           order_status <> 'delivered' AND trim(lower(order_status), ' ') = 'delivered'
               AS status_spelling,
           order_status = 'delivered' AND order_delivered_customer_date IS NULL
               AS delivered_without_time,
           order_status IS DISTINCT FROM 'delivered' AND order_delivered_customer_date IS NOT NULL
               AS time_without_delivered,
           order_estimated_delivery_date IS NULL AS missing_estimate,
           steps <> list_sort(steps) AS out_of_sequence
    FROM (SELECT *,
                 [t FOR t IN [order_purchase_timestamp, order_approved_at,
                              order_delivered_carrier_date, order_delivered_customer_date]
                  IF t IS NOT NULL] AS steps
          FROM raw_orders)
)
SELECT order_id, fault, count(*) AS row_count
FROM (UNPIVOT tested ON COLUMNS(* EXCLUDE (order_id)) INTO NAME fault VALUE applies)
WHERE applies
GROUP BY ALL
