-- uses: checked_records, file_outcomes
SELECT * FROM checked_records
WHERE is_data AND file_path IN (SELECT file_path FROM file_outcomes WHERE bad_records = 0)
