-- uses: fact_rows
WITH bad AS (
    SELECT seller_id, order_month, count(*) AS n, sum(perfect_order_flag) AS perfect
    FROM fact_rows
    WHERE order_month IS NOT NULL
    GROUP BY seller_id, order_month
    WINDOW market AS (PARTITION BY order_month)
    QUALIFY seller_id IS NOT NULL AND perfect * sum(n) OVER market < n * sum(perfect) OVER market
), marked AS (
    SELECT *,
           lag(order_month) OVER (PARTITION BY seller_id ORDER BY order_month) + INTERVAL 1 MONTH
               IS DISTINCT FROM order_month AS starts
    FROM bad
), numbered AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY seller_id ORDER BY order_month) AS streak
    FROM marked
)
SELECT seller_id, min(order_month) AS first_month, max(order_month) AS last_month,
       count(*)::INTEGER AS months, sum(n)::BIGINT AS total_orders,
       sum(perfect)::BIGINT AS perfect_rows
FROM numbered
GROUP BY seller_id, streak
HAVING count(*) >= 3
