-- uses: dim_date
SELECT date_key,
       count(order_purchase_timestamp) AS open_orders,
       count(*) FILTER (order_estimated_delivery_date::DATE < date_key) AS overdue_orders
FROM dim_date
LEFT JOIN (FROM raw_orders WHERE coalesce(order_status, '') NOT IN ('canceled', 'unavailable'))
    ON order_purchase_timestamp::DATE <= date_key
   AND coalesce(order_delivered_customer_date::DATE, DATE '9999-12-31') > date_key
GROUP BY ALL
