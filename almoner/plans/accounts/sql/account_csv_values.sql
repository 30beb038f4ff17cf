SELECT file_id, record_no, generate_subscripts(fields, 1)::INT AS column_no,
       unnest(header) AS column_name, unnest([nullif(field, '') FOR field IN fields]) AS value
FROM $well_formed_records JOIN landed_files USING (file_id)
WHERE contains(file_name, 'account_')
