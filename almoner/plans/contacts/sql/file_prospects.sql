-- The people whom the linkage looks for among the contacts.
SELECT nullif(fields[list_position(header, 'full_name')], '') AS full_name,
       nullif(fields[list_position(header, 'email')], '') AS email,
       nullif(fields[list_position(header, 'zip')], '') AS zip,
       count(*) AS record_count
FROM $well_formed_records JOIN landed_files USING (file_id)
WHERE contains(file_name, 'account_')
GROUP BY ALL
