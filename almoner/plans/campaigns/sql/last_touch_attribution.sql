WITH responses AS (
    SELECT contactid, firstrespondeddate AS responded_on, min(campaignid) AS campaignid
    FROM crm_campaign_member
    WHERE hasresponded AND campaignid IS NOT NULL AND firstrespondeddate IS NOT NULL
    GROUP BY ALL
),
credited AS (
    SELECT if(closedate - responded_on <= 90, r.campaignid, NULL) AS campaign_id, g.campaignid AS tagged, amount
    FROM (FROM crm_opportunity WHERE iswon) g
    ASOF LEFT JOIN responses r ON r.contactid = g.contactid AND g.closedate >= r.responded_on
)
SELECT campaign_id, count(*) AS gift_count, coalesce(sum(amount), 0) AS attributed_amount,
       count(*) FILTER (tagged = campaign_id) AS tagged_alike
FROM credited
GROUP BY campaign_id
