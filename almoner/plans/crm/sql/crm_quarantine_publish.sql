WITH ids AS (
    SELECT table_name, id, sum(copies) AS n, id IS NOT NULL AND count(*) = 1 AS clean
    FROM $crm_row_versions
    GROUP BY table_name, id
),
answered AS (
    SELECT DISTINCT campaignid
    FROM crm_campaign_member
    WHERE hasresponded
      AND id IN (SELECT id FROM ids WHERE clean AND table_name = 'crm_campaign_member')
      AND campaignid IN (SELECT id FROM ids WHERE clean AND table_name = 'crm_campaign')
)
SELECT table_name,
       coalesce(sum(n), 0)::BIGINT AS input_rows,
       coalesce(sum(n) FILTER (id IS NULL), 0)::BIGINT AS null_key_rows,
       coalesce(sum(n) FILTER (id IS NOT NULL AND NOT clean), 0)::BIGINT AS conflict_rows,
       coalesce(sum(n - 1) FILTER (clean), 0)::BIGINT AS copy_rows,
       count(*) FILTER (clean) AS clean_rows,
       CASE table_name WHEN 'crm_contact' THEN count(*) FILTER (clean)
                       WHEN 'crm_campaign' THEN (SELECT count(*) FROM answered) END AS mart_rows
FROM unnest(['crm_contact', 'crm_opportunity', 'crm_campaign', 'crm_campaign_member']) AS names(table_name)
LEFT JOIN ids USING (table_name)
GROUP BY table_name
