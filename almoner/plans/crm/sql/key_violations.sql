SELECT table_name, id AS key_value, if(id IS NULL, 'not_null', 'unique') AS test_name,
       sum(copies)::BIGINT AS row_count, count(*) AS version_count
FROM $crm_row_versions
GROUP BY table_name, id
HAVING id IS NULL OR sum(copies) > 1
