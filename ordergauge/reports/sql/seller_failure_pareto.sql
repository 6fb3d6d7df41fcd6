-- uses: fact_rows
SELECT seller_id,
       count(*) AS imperfect_rows,
       row_number() OVER worst_first AS failure_rank,
       100 * sum(count(*)) OVER worst_first / sum(count(*)) OVER () AS cumulative_pct
FROM fact_rows
WHERE perfect_order_flag = 0 AND seller_id IS NOT NULL
GROUP BY seller_id
WINDOW worst_first AS (ORDER BY count(*) DESC, seller_id)
