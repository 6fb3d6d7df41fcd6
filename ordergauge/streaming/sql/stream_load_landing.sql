-- uses: file_outcomes
SELECT file_path, tbl,
       if(bad_records = 0, 'LOADED', 'REFUSED') AS status,
       if(bad_records = 0, data_records, 0) AS rows_loaded
FROM file_outcomes
