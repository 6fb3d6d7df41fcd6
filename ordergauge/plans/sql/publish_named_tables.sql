-- uses: order_versions, version_rows
WITH counted AS (
    SELECT stage,
           (SELECT count(*) FROM order_versions WHERE origin = orders_from) AS order_rows,
           (SELECT count(*) FROM version_rows WHERE origin IN facts_from) AS n,
           (SELECT count(*) FROM version_rows WHERE origin IN facts_from AND perfect_order_flag = 1)
               AS perfect
    FROM (VALUES ('built', 'stored', ['stored']),
                 ('appended', 'stored', ['stored', 'change']),
                 ('merged', 'merged', ['stored', 'change']),
                 ('rebuilt', 'merged', ['merged'])) AS stages(stage, orders_from, facts_from)
)
SELECT stage, order_rows, n AS fact_rows,
       (20000 * perfect + n) // nullif(2 * n, 0) / 100 AS perfect_order_pct
FROM counted
