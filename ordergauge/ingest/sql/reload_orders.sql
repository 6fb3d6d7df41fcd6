-- uses: load_orders
SELECT stage,
       has_stored * (SELECT count(*) FROM raw_orders)
       + has_landed * (SELECT count(*) FROM load_orders) AS row_count
FROM (VALUES ('start', 1, 0), ('load', 1, 1), ('load_again', 1, 1), ('truncate', 0, 0),
             ('reload', 0, 1)) AS stages(stage, has_stored, has_landed)
