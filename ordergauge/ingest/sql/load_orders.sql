-- uses: accepted_records
SELECT texts[1] AS order_id,
       texts[2] AS customer_id,
       texts[3] AS order_status,
       texts[4]::TIMESTAMP AS order_purchase_timestamp,
       texts[5]::TIMESTAMP AS order_approved_at,
       texts[6]::TIMESTAMP AS order_delivered_carrier_date,
       texts[7]::TIMESTAMP AS order_delivered_customer_date,
       texts[8]::TIMESTAMP AS order_estimated_delivery_date
FROM accepted_records
WHERE tbl = 'orders'
