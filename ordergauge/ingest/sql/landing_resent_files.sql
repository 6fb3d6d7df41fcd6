WITH contents AS (
    SELECT file_path, max(landed_at) AS landed_at, count(*) AS data_records,
           list((record_no, record_text) ORDER BY record_no) AS content
    FROM landing_records
    WHERE record_no <> 1
    GROUP BY file_path
)
SELECT file_path,
       first_value(file_path) OVER (
           PARTITION BY split_part(file_path, '/', 1), content
           ORDER BY landed_at, file_path) AS first_sent_as,
       data_records
FROM contents
QUALIFY file_path <> first_sent_as
