WITH audiences AS (
    SELECT campaignid, contactid, count(*) OVER (PARTITION BY campaignid) AS size
    FROM crm_campaign_member
    WHERE hasresponded AND campaignid IS NOT NULL AND contactid IS NOT NULL
    GROUP BY campaignid, contactid
)
SELECT a.campaignid AS campaign_a, b.campaignid AS campaign_b, count(*) AS shared_responders,
       a.size AS responders_a, b.size AS responders_b, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM audiences a JOIN audiences b ON a.contactid = b.contactid AND a.campaignid < b.campaignid
GROUP BY a.campaignid, b.campaignid, a.size, b.size
HAVING count(*) >= 2
