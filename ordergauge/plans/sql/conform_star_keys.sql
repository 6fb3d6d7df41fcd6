-- uses: fact_rows
WITH listed AS (
    SELECT 'dim_customer' AS dimension, customer_id AS member_id,
           customer_city AS city, customer_state AS state, NULL::VARCHAR AS category
    FROM raw_customers
    UNION ALL SELECT 'dim_seller', seller_id, seller_city, seller_state, NULL FROM raw_sellers
    UNION ALL SELECT 'dim_product', product_id, NULL, NULL, product_category_name FROM raw_products
), chosen AS (
    SELECT * FROM (SELECT *, count(*) AS n FROM listed WHERE member_id IS NOT NULL GROUP BY ALL)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY dimension, member_id
        ORDER BY n DESC, city NULLS LAST, state NULLS LAST, category NULLS LAST)
), used AS (
    SELECT dimension, coalesce(id, 'unknown') AS member_id, count(*) AS uses
    FROM (SELECT unnest(['dim_customer', 'dim_seller', 'dim_product']) AS dimension,
                 unnest([customer_id, seller_id, product_id]) AS id
          FROM fact_rows)
    GROUP BY ALL
)
SELECT dimension, member_id, city, state, category,
       n IS NULL AS inferred, coalesce(uses, 0) AS fact_rows
FROM chosen FULL JOIN used USING (dimension, member_id)
