-- uses: accepted_records
SELECT texts[1] AS seller_id,
       texts[2] AS seller_zip_code_prefix,
       texts[3] AS seller_city,
       texts[4] AS seller_state
FROM accepted_records
WHERE tbl = 'sellers'
