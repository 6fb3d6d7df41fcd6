SELECT file_path,
       split_part(file_path, '/', 1) AS folder,
       sum(strlen(record_text) + 1)::BIGINT AS size_bytes,
       count(*) FILTER (record_no <> 1) AS data_records,
       max(landed_at) AS last_modified
FROM landing_records
GROUP BY ALL
