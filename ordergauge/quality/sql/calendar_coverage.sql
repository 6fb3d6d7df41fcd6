-- uses: fact_rows
SELECT DATE '2016-01-01' AS calendar_first,
       DATE '2019-04-14' AS calendar_last,
       1200::BIGINT AS calendar_days,
       min(order_date) AS first_order_date,
       max(order_date) AS last_order_date,
       count(*) FILTER (order_date < DATE '2016-01-01') AS rows_before,
       count(*) FILTER (order_date BETWEEN DATE '2016-01-01' AND DATE '2019-04-14') AS rows_inside,
       count(*) FILTER (order_date > DATE '2019-04-14') AS rows_after,
       count(*) FILTER (order_date IS NULL) AS rows_undated
FROM fact_rows
