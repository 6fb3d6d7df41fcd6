-- uses: declared_columns
WITH headers AS (
    SELECT *, string_split(lower(replace(record_text, '"', '')), ',') AS header
    FROM landing_records
    JOIN declared_columns ON starts_with(file_path, tbl || '/')
    WHERE record_no = 1
)
SELECT file_path, tbl,
       coalesce(array_to_string([n FOR n IN names IF NOT list_contains(header, n)], ','), '')
           AS missing_columns,
       coalesce(array_to_string([n FOR n IN header IF NOT list_contains(names, n)], ','), '')
           AS extra_columns
FROM headers
WHERE header <> names
