WITH tests AS (
    SELECT table_name, unnest(['unique', 'not_null']) AS test_name
    FROM unnest(['crm_contact', 'crm_opportunity', 'crm_campaign', 'crm_campaign_member']) AS names(table_name)
)
SELECT table_name AS model, test_name,
       (SELECT coalesce(sum(copies), 0)::BIGINT FROM $crm_row_versions WHERE table_name = tests.table_name)
           AS model_rows,
       if(test_name = 'unique', count(row_count), coalesce(sum(row_count), 0))::BIGINT AS failures,
       failures = 0 AS passed
FROM tests LEFT JOIN $key_violations USING (table_name, test_name)
GROUP BY table_name, test_name
