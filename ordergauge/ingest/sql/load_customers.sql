-- uses: accepted_records
SELECT texts[1] AS customer_id,
       texts[2] AS customer_unique_id,
       texts[3] AS customer_zip_code_prefix,
       texts[4] AS customer_city,
       texts[5] AS customer_state
FROM accepted_records
WHERE tbl = 'customers'
