-- uses: checked_records
SELECT file_path, tbl,
       count(*) FILTER (is_data) AS data_records,
       count(reason) AS bad_records,
       min(record_no) FILTER (reason IS NOT NULL) AS first_bad_record
FROM checked_records
GROUP BY ALL
