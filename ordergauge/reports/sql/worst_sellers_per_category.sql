-- uses: fact_rows, dim_product
WITH cells AS (
    SELECT product_category_name, seller_id, count(*) AS n, sum(perfect_order_flag) AS perfect,
           sum(count(*)) OVER category AS category_n,
           sum(sum(perfect_order_flag)) OVER category AS category_perfect
    FROM fact_rows
    JOIN dim_product USING (product_id)
    GROUP BY product_category_name, seller_id
    WINDOW category AS (PARTITION BY product_category_name)
)
SELECT product_category_name,
       row_number() OVER (
           PARTITION BY product_category_name
           ORDER BY perfect / n, n DESC, seller_id)::INTEGER AS worst_rank,
       seller_id,
       n AS total_orders,
       (20000 * perfect + n) // (2 * n) / 100 AS perfect_order_pct,
       (20000 * category_perfect + category_n) // (2 * category_n) / 100 AS category_perfect_pct
FROM cells
WHERE seller_id IS NOT NULL AND n >= 10
QUALIFY worst_rank <= 3
