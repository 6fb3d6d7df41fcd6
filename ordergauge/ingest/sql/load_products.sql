-- uses: accepted_records
SELECT texts[1] AS product_id,
       texts[2] AS product_category_name,
       texts[3]::DOUBLE AS product_weight_g,
       texts[4]::DOUBLE AS product_length_cm,
       texts[5]::DOUBLE AS product_height_cm,
       texts[6]::DOUBLE AS product_width_cm
FROM accepted_records
WHERE tbl = 'products'
