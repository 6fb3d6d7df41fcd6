-- uses: checked_records
SELECT file_path, record_no, reason, bad_column, record_text
FROM checked_records
WHERE reason IS NOT NULL
