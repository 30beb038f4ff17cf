SELECT file_id, record_no, column_no::INT AS column_no, nullif(fields[1], '') AS skill, header[column_no] AS person,
       if(regexp_full_match(trim(fields[column_no], ' '), '-?[0-9]{1,9}'), try_cast(fields[column_no] AS INT), NULL)
           AS proficiency
FROM (SELECT *, unnest(generate_series(2, len(header))) AS column_no FROM $well_formed_records)
JOIN landed_files USING (file_id)
WHERE starts_with(file_name, 'skills_') AND ends_with(file_name, '.csv')
