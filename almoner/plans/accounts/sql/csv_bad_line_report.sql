WITH records AS (
    SELECT file_id, record_no, len(fields)::INT AS found_fields,
           first(found_fields) OVER (PARTITION BY file_id ORDER BY record_no) AS expected_fields
    FROM $csv_records
)
SELECT file_id, record_no, file_name,
       CASE WHEN found_fields IS NULL THEN 'open_quote'
            WHEN found_fields > expected_fields THEN 'too_many_fields'
            ELSE 'too_few_fields' END AS problem,
       expected_fields, found_fields
FROM records JOIN landed_files USING (file_id)
WHERE contains(file_name, 'account_') AND (found_fields IS NULL OR found_fields <> expected_fields)
