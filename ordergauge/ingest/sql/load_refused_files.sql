-- uses: checked_records, file_outcomes
SELECT f.*, r.reason, r.bad_column
FROM file_outcomes AS f
JOIN checked_records AS r ON r.file_path = f.file_path AND r.record_no = f.first_bad_record
