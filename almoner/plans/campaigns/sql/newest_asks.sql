-- The rows that the response model scores.
SELECT campaignid AS campaign_id, contactid AS contact_id, bool_or(hasresponded IS TRUE) AS responded
FROM crm_campaign_member
WHERE createddate >= DATE '2024-01-01' AND campaignid IS NOT NULL AND contactid IS NOT NULL
GROUP BY ALL
