-- uses: declared_columns, file_outcomes
SELECT tbl,
       count(*) FILTER (bad_records = 0) AS files_loaded,
       count(*) FILTER (bad_records > 0) AS files_refused,
       coalesce(sum(data_records) FILTER (bad_records = 0), 0)::BIGINT AS row_count
FROM declared_columns
LEFT JOIN file_outcomes USING (tbl)
GROUP BY ALL
