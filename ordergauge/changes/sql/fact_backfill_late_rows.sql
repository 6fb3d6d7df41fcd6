-- uses: fact_rows, version_rows_with_late
WITH states AS (
    SELECT 'before' AS state, order_date, perfect_order_flag FROM fact_rows
    UNION ALL
    SELECT 'after', order_date, perfect_order_flag
    FROM version_rows_with_late
    WHERE origin = 'stored'
    UNION ALL
    SELECT 'affected', order_purchase_timestamp::DATE, NULL
    FROM raw_orders
    WHERE order_id IN (SELECT order_id FROM late_order_items
                       UNION SELECT order_id FROM late_order_reviews)
)
SELECT date_trunc('month', order_date)::DATE AS order_month,
       count(*) FILTER (state = 'before') AS rows_before,
       count(*) FILTER (state = 'after') AS rows_after,
       count(*) FILTER (state = 'before' AND perfect_order_flag = 1) AS perfect_before,
       count(*) FILTER (state = 'after' AND perfect_order_flag = 1) AS perfect_after
FROM states
GROUP BY ALL
HAVING bool_or(state = 'affected')
