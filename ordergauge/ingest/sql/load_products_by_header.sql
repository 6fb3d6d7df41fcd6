-- uses: checked_records
WITH headers AS (
    SELECT file_path, [lower(name) FOR name IN texts] AS header
    FROM checked_records
    WHERE NOT is_data AND well_quoted
), bound AS (
    SELECT file_path,
           coalesce(well_quoted AND len(texts) = len(header), false) AS fits_header,
           [texts[list_position(header, name)] FOR name IN names] AS cells
    FROM checked_records
    LEFT JOIN headers USING (file_path)
    WHERE tbl = 'products' AND is_data
), refused AS (
    SELECT file_path FROM bound
    WHERE NOT fits_header
       OR len([c FOR c IN cells[3:] IF NOT regexp_full_match(c, '-?\d+(\.\d+)?')]) > 0
)
SELECT cells[1] AS product_id,
       cells[2] AS product_category_name,
       cells[3]::DOUBLE AS product_weight_g,
       cells[4]::DOUBLE AS product_length_cm,
       cells[5]::DOUBLE AS product_height_cm,
       cells[6]::DOUBLE AS product_width_cm
FROM bound
ANTI JOIN refused USING (file_path)
