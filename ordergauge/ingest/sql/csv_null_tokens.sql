-- uses: checked_records
WITH cells AS (
    SELECT tbl, unnest(names) AS column_name, unnest(fields) AS field, unnest(texts) AS text
    FROM checked_records
    WHERE is_data AND well_shaped
)
SELECT tbl, column_name,
       count(*) AS fields,
       count(*) FILTER (text IS NULL AND NOT contains(field, 'NULL')) AS empty_fields,
       count(*) FILTER (text IS NULL AND contains(field, 'NULL')) AS null_words,
       count(*) FILTER (lower(trim(text, ' ')) IN ('', 'null', 'none', 'n/a', 'nan', '\n'))
           AS lookalikes
FROM cells
GROUP BY ALL
