SELECT file_id, record_no, header, fields
FROM $csv_records JOIN $csv_file_summaries USING (file_id)
WHERE record_no > 0 AND NOT malformed
