WITH counted AS (
    SELECT 'orders' AS tbl, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0"
    FROM raw_orders
    UNION ALL BY NAME
    SELECT 'order_items' AS tbl, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0"
    FROM raw_order_items
    UNION ALL BY NAME
    SELECT 'customers' AS tbl, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0"
    FROM raw_customers
    UNION ALL BY NAME
    SELECT 'sellers' AS tbl, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0"
    FROM raw_sellers
    UNION ALL BY NAME
    SELECT 'products' AS tbl, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0"
    FROM raw_products
    UNION ALL BY NAME
    SELECT 'order_reviews' AS tbl, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0"
    FROM raw_order_reviews
)
SELECT tbl, column_name,
       counts[1] AS row_count, counts[1] - counts[2] AS null_count, counts[3] AS distinct_count
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (tbl)) INTO NAME column_name VALUE counts)
