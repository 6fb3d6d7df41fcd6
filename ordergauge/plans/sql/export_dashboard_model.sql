-- uses: fact_rows, dim_customer, dim_seller, dim_product, dim_date
WITH listed(dimension, id) AS (
    SELECT 'dim_customer', customer_id FROM dim_customer
    UNION ALL SELECT 'dim_seller', seller_id FROM dim_seller
    UNION ALL SELECT 'dim_product', product_id FROM dim_product
    UNION ALL SELECT 'dim_date', date_key::VARCHAR FROM dim_date
), used(dimension, id) AS (
    SELECT 'dim_customer', customer_id FROM fact_rows
    UNION ALL SELECT 'dim_seller', seller_id FROM fact_rows
    UNION ALL SELECT 'dim_product', product_id FROM fact_rows
    UNION ALL SELECT 'dim_date', order_date::VARCHAR FROM fact_rows
), repeated AS (
    SELECT dimension, id FROM listed GROUP BY ALL HAVING count(id) > 1
), unmatched AS (
    SELECT * FROM used ANTI JOIN listed USING (dimension, id)
)
SELECT name AS dimension,
       (SELECT count(*) FROM listed WHERE listed.dimension = name) AS dim_rows,
       (SELECT count(*) FROM repeated WHERE repeated.dimension = name) AS repeated_keys,
       (SELECT count(*) FROM used WHERE used.dimension = name) AS fact_rows,
       (SELECT count(*) FROM unmatched WHERE unmatched.dimension = name) AS unmatched_fact_rows
FROM (VALUES ('dim_customer'), ('dim_seller'), ('dim_product'), ('dim_date')) AS dimensions(name)
