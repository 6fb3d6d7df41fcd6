-- uses: fact_rows
SELECT order_month,
       CASE WHEN order_status IS DISTINCT FROM 'delivered' THEN 'not_delivered'
            WHEN delivered_date IS NULL OR estimated_delivery_date IS NULL THEN 'missing_time'
            WHEN on_time_flag = 0 THEN 'late'
            WHEN review_score IS NULL THEN 'no_score'
            ELSE 'low_score' END AS cause,
       count(*) AS fact_rows,
       round(coalesce(sum(price), 0), 2) AS sales_value
FROM fact_rows
WHERE perfect_order_flag = 0
GROUP BY ALL
