WITH days AS (
    SELECT order_purchase_timestamp::DATE AS day, count(*) AS n
    FROM raw_orders WHERE day IS NOT NULL GROUP BY ALL
), judged AS (
    SELECT day,
           count(*) OVER recent >= 3
           AND sum(n) OVER recent * 500 >= sum(n) OVER ()
           AND n * 4 * 28 >= sum(n) OVER recent AS trading
    FROM days
    WINDOW recent AS (ORDER BY day RANGE INTERVAL 27 DAYS PRECEDING)
)
SELECT coalesce(max(day) FILTER (trading), max(day)) AS as_of FROM judged
