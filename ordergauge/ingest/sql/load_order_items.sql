-- uses: accepted_records
SELECT texts[1] AS order_id,
       texts[2]::BIGINT AS order_item_id,
       texts[3] AS product_id,
       texts[4] AS seller_id,
       texts[5]::TIMESTAMP AS shipping_limit_date,
       texts[6]::DOUBLE AS price,
       texts[7]::DOUBLE AS freight_value
FROM accepted_records
WHERE tbl = 'order_items'
