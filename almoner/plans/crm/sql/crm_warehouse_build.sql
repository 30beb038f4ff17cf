WITH keys AS (
    SELECT 'stg_contacts' AS model, id FROM crm_contact
    UNION ALL SELECT 'stg_opportunities', id FROM crm_opportunity
    UNION ALL SELECT 'stg_campaigns', id FROM crm_campaign
    UNION ALL SELECT 'stg_campaign_members', id FROM crm_campaign_member
    UNION ALL SELECT 'contact', id FROM crm_contact
    UNION ALL SELECT 'campaign_performance', id FROM (
        SELECT DISTINCT id, name, type, status, startdate, enddate, actualcost
        FROM crm_campaign
        WHERE id IN (SELECT campaignid FROM crm_campaign_member WHERE hasresponded)
    )
),
tests AS (
    SELECT model, unnest(['unique', 'not_null']) AS test_name
    FROM unnest([
        'stg_contacts', 'stg_opportunities', 'stg_campaigns', 'stg_campaign_members', 'contact', 'campaign_performance'
    ]) AS models(model)
)
SELECT model, test_name,
       coalesce(sum(n), 0)::BIGINT AS model_rows,
       if(test_name = 'unique', count(id) FILTER (n > 1), coalesce(sum(n) FILTER (id IS NULL), 0))::BIGINT AS failures,
       failures = 0 AS passed
FROM tests LEFT JOIN (SELECT model, id, count(*) AS n FROM keys GROUP BY ALL) USING (model)
GROUP BY model, test_name
