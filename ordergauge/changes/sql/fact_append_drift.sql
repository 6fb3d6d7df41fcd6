-- uses: version_rows
SELECT order_id,
       count(*) FILTER (origin <> 'merged') AS appended_rows,
       count(*) FILTER (origin = 'merged') AS rebuilt_rows,
       count(*) FILTER (origin <> 'merged' AND perfect_order_flag = 1) AS appended_perfect_rows,
       count(*) FILTER (origin = 'merged' AND perfect_order_flag = 1) AS rebuilt_perfect_rows
FROM version_rows
GROUP BY order_id
HAVING appended_rows <> rebuilt_rows OR appended_perfect_rows <> rebuilt_perfect_rows
