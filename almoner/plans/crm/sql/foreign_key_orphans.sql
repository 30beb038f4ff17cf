WITH referring AS (
    SELECT 'crm_opportunity' AS table_name, contactid, campaignid FROM crm_opportunity
    UNION ALL SELECT 'crm_campaign_member', contactid, campaignid FROM crm_campaign_member
)
SELECT table_name, 'contactid' AS column_name, contactid AS missing_id, count(*) AS row_count
FROM referring ANTI JOIN crm_contact ON id = contactid
WHERE contactid IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT table_name, 'campaignid', campaignid, count(*)
FROM referring ANTI JOIN crm_campaign ON id = campaignid
WHERE campaignid IS NOT NULL
GROUP BY ALL
