-- uses: reported_deliveries
SELECT delivered_at::DATE AS delivery_date,
       count(*) AS deliveries,
       count(*) FILTER (delivered_at <= promised_at) AS on_time_deliveries
FROM (SELECT DISTINCT order_id, delivered_at, promised_at FROM reported_deliveries)
GROUP BY ALL
