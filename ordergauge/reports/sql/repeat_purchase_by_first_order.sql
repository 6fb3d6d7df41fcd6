-- uses: fact_rows
WITH owned AS (
    SELECT customer_unique_id, perfect_order_flag, order_purchase_timestamp AS bought,
           min(order_purchase_timestamp) OVER (PARTITION BY customer_unique_id) AS first_bought
    FROM fact_rows
    JOIN raw_customers USING (customer_id)
    WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
), people AS (
    SELECT date_trunc('month', first_bought)::DATE AS first_month,
           bool_or(bought = first_bought AND perfect_order_flag = 1) AS first_perfect,
           bool_or(bought > first_bought AND bought <= first_bought + INTERVAL 180 DAYS) AS back
    FROM owned
    GROUP BY customer_unique_id, first_bought
)
SELECT first_month, first_perfect, count(*) AS buyers, count(*) FILTER (back) AS returning_buyers
FROM people
GROUP BY ALL
