WITH versions AS (
    SELECT 0 AS step_no, * FROM raw_orders
    UNION ALL SELECT unnest([1, 2, 3]), * FROM (SELECT DISTINCT * FROM raw_orders)
), units AS (
    SELECT 0 AS step_no, * FROM raw_order_items
    UNION ALL SELECT unnest([1, 2, 3]), * FROM (SELECT DISTINCT * FROM raw_order_items)
), scores AS (
    SELECT 0 AS step_no, * FROM raw_order_reviews
    UNION ALL SELECT unnest([1, 2]), * FROM (SELECT DISTINCT * FROM raw_order_reviews)
    UNION ALL
    SELECT 3, * FROM raw_order_reviews
    QUALIFY row_number() OVER (PARTITION BY order_id
                               ORDER BY review_creation_date DESC NULLS LAST,
                                        review_score DESC NULLS LAST) = 1
), judged AS (
    SELECT step_no, order_id,
           if(step_no >= 2, lower(trim(order_status, ' ')), order_status) = 'delivered'
               AND order_delivered_customer_date <= order_estimated_delivery_date AS punctual,
           review_score >= 4 AS pleased
    FROM versions
    JOIN units USING (step_no, order_id)
    LEFT JOIN scores USING (step_no, order_id)
), counted AS (
    SELECT step_no, step,
           count(order_id) AS n,
           count(*) FILTER (punctual) AS on_time,
           count(*) FILTER (pleased) AS satisfied,
           count(*) FILTER (punctual AND pleased) AS perfect
    FROM (VALUES (0, 'as_loaded'), (1, 'without_copies'),
                 (2, 'status_respelt'), (3, 'latest_review')) AS steps(step_no, step)
    LEFT JOIN judged USING (step_no)
    GROUP BY ALL
)
SELECT step_no, step, n AS fact_rows,
       (20000 * on_time + n) // nullif(2 * n, 0) / 100 AS on_time_delivery_pct,
       (20000 * satisfied + n) // nullif(2 * n, 0) / 100 AS satisfaction_pct,
       (20000 * perfect + n) // nullif(2 * n, 0) / 100 AS perfect_order_pct
FROM counted
