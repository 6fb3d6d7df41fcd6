WITH removed AS (FROM prior_orders EXCEPT ALL FROM raw_orders),
     added AS (FROM raw_orders EXCEPT ALL FROM prior_orders)
SELECT if(order_id IN (SELECT order_id FROM added), 'update_before', 'delete') AS change_type, *
FROM removed
UNION ALL
SELECT if(order_id IN (SELECT order_id FROM removed), 'update_after', 'insert'), *
FROM added
