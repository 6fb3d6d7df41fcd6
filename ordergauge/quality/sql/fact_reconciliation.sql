WITH sized AS (
    SELECT seller_id, price,
           (SELECT count(*) FROM raw_orders AS o WHERE o.order_id = i.order_id) AS copies,
           (SELECT count(*) FROM raw_order_reviews AS r WHERE r.order_id = i.order_id) AS reviews
    FROM raw_order_items AS i
)
SELECT seller_id,
       count(*) AS item_rows,
       count(*) FILTER (copies = 0) AS lost_rows,
       sum(greatest(copies - 1, 0))::BIGINT AS order_extra_rows,
       sum(copies * greatest(reviews - 1, 0))::BIGINT AS review_extra_rows,
       sum(copies * greatest(reviews, 1))::BIGINT AS fact_rows,
       round(coalesce(sum(price), 0), 2) AS item_value,
       round(coalesce(sum(price * copies * greatest(reviews, 1)), 0), 2) AS fact_value
FROM sized
GROUP BY ALL
