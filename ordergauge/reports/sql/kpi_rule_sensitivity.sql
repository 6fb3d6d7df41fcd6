-- uses: fact_rows
WITH rules(time_rule, min_score) AS (
    VALUES ('timestamp', 3), ('timestamp', 4), ('timestamp', 5),
           ('date', 3), ('date', 4), ('date', 5)
), judged AS (
    SELECT time_rule, min_score, order_id,
           if(time_rule = 'date',
              order_status = 'delivered' AND delivered_date <= estimated_delivery_date,
              on_time_flag = 1) AS punctual,
           review_score >= min_score AS pleased
    FROM rules
    LEFT JOIN fact_rows ON true
), counted AS (
    SELECT time_rule, min_score,
           nullif(count(order_id), 0) AS n,
           count(*) FILTER (punctual) AS on_time,
           count(*) FILTER (pleased) AS satisfied,
           count(*) FILTER (punctual AND pleased) AS perfect
    FROM judged
    GROUP BY ALL
)
SELECT time_rule, min_score,
       (20000 * on_time + n) // (2 * n) / 100 AS on_time_delivery_pct,
       (20000 * satisfied + n) // (2 * n) / 100 AS satisfaction_pct,
       (20000 * perfect + n) // (2 * n) / 100 AS perfect_order_pct
FROM counted
