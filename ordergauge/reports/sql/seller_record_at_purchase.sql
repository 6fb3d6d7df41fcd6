WITH sold AS (
    SELECT * FROM raw_orders JOIN raw_order_items USING (order_id) WHERE seller_id IS NOT NULL
), deliveries AS (
    SELECT DISTINCT seller_id, order_id,
           order_delivered_customer_date AS arrived, order_estimated_delivery_date AS promised
    FROM sold
    WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
), records AS (
    SELECT DISTINCT seller_id, arrived,
           count(*) OVER so_far AS n,
           count(*) FILTER (arrived <= promised) OVER so_far AS on_time
    FROM deliveries
    WINDOW so_far AS (PARTITION BY seller_id ORDER BY arrived)
), purchases AS (
    SELECT DISTINCT order_id, seller_id, order_purchase_timestamp
    FROM sold
    WHERE order_purchase_timestamp IS NOT NULL
)
SELECT p.*, coalesce(n, 0) AS prior_deliveries, coalesce(on_time, 0) AS prior_on_time
FROM purchases AS p
ASOF LEFT JOIN records AS r ON p.seller_id = r.seller_id AND p.order_purchase_timestamp > r.arrived
