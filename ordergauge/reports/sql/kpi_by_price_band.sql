-- uses: fact_rows
SELECT list_max([edge FOR edge IN [0, 10, 25, 50, 100, 250, 500, 1000] IF edge <= price])::DOUBLE
           AS price_from,
       count(*) AS total_orders,
       (20000 * sum(on_time_flag) + count(*)) // (2 * count(*)) / 100 AS on_time_delivery_pct,
       (20000 * sum(satisfied_flag) + count(*)) // (2 * count(*)) / 100 AS satisfaction_pct,
       (20000 * sum(perfect_order_flag) + count(*)) // (2 * count(*)) / 100 AS perfect_order_pct
FROM fact_rows
GROUP BY price_from
