-- uses: declared_columns
WITH split AS (
    SELECT *,
           regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS fields
    FROM landing_records
    JOIN declared_columns ON starts_with(file_path, tbl || '/')
), unquoted AS (
    SELECT *,
           coalesce(array_to_string(fields, ',') = record_text, false) AS well_quoted,
           [nullif(nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), ''), 'NULL')
            FOR f IN fields] AS texts
    FROM split
), typed AS (
    SELECT *,
           record_no <> 1 AS is_data,
           well_quoted AND len(fields) = len(names) AS well_shaped,
           [names[n] FOR n IN generate_series(1, len(names))
            IF texts[n] IS NOT NULL AND NOT CASE kinds[n]
                WHEN 'int' THEN regexp_full_match(texts[n], '-?\d+')
                                AND try_cast(texts[n] AS INTEGER) IS NOT NULL
                WHEN 'long' THEN regexp_full_match(texts[n], '-?\d+')
                                 AND try_cast(texts[n] AS BIGINT) IS NOT NULL
                WHEN 'double' THEN regexp_full_match(texts[n], '-?\d+(\.\d+)?')
                WHEN 'time' THEN length(texts[n]) = 19
                                 AND try_cast(texts[n] AS TIMESTAMP)::VARCHAR
                                     IS NOT DISTINCT FROM texts[n]
                ELSE true END] AS misfits
    FROM unquoted
)
SELECT *,
       CASE WHEN is_data AND well_shaped THEN misfits[1] END AS bad_column,
       CASE WHEN is_data AND NOT well_shaped THEN 'shape'
            WHEN is_data AND len(misfits) > 0 THEN 'type' END AS reason
FROM typed
