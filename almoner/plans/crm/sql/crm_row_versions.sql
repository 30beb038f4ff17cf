-- Every distinct row of the four tables, reduced to its id and its number of copies.
SELECT 'crm_contact' AS table_name, id, copies FROM (SELECT *, count(*) AS copies FROM crm_contact GROUP BY ALL)
UNION ALL
SELECT 'crm_opportunity', id, copies FROM (SELECT *, count(*) AS copies FROM crm_opportunity GROUP BY ALL)
UNION ALL
SELECT 'crm_campaign', id, copies FROM (SELECT *, count(*) AS copies FROM crm_campaign GROUP BY ALL)
UNION ALL
SELECT 'crm_campaign_member', id, copies FROM (SELECT *, count(*) AS copies FROM crm_campaign_member GROUP BY ALL)
