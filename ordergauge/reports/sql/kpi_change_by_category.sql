-- uses: fact_rows, dim_product
WITH sold AS (
    FROM fact_rows LEFT JOIN dim_product USING (product_id) WHERE order_month IS NOT NULL
), months AS (
    SELECT order_month, count(*) AS n, avg(perfect_order_flag) AS rate FROM sold GROUP BY ALL
), cells AS (
    SELECT this.order_month, product_category_name, this.rate AS norm, past.rate AS old_norm,
           count(*) FILTER (sold.order_month = this.order_month) AS total_orders,
           total_orders / any_value(this.n) AS share,
           (count(*) - total_orders) / any_value(past.n) AS old_share,
           avg(perfect_order_flag) FILTER (sold.order_month = this.order_month) AS new_rate,
           avg(perfect_order_flag) FILTER (sold.order_month = past.order_month) AS old_rate
    FROM months AS this
    JOIN months AS past ON past.order_month = this.order_month - INTERVAL 1 MONTH
    JOIN sold ON sold.order_month IN (this.order_month, past.order_month)
    GROUP BY 1, 2, 3, 4
)
SELECT order_month, product_category_name, total_orders,
       100 * coalesce(new_rate - old_rate, 0) * (share + old_share) / 2 AS rate_points,
       100 * (share - old_share) * (list_avg([new_rate, old_rate]) - (norm + old_norm) / 2)
           AS mix_points,
       100 * (norm - old_norm) AS month_points
FROM cells
