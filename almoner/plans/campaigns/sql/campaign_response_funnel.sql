SELECT k.id AS campaign_id,
       count(DISTINCT m.contactid) AS contacts_asked,
       count(DISTINCT m.contactid) FILTER (hasresponded) AS responders,
       count(DISTINCT g.contactid) FILTER (hasresponded) AS givers,
       responders / nullif(contacts_asked, 0) AS response_rate,
       givers / nullif(responders, 0) AS giving_rate
FROM $campaign_facts k
LEFT JOIN crm_campaign_member m ON m.campaignid = k.id
LEFT JOIN (SELECT DISTINCT campaignid, contactid FROM crm_opportunity WHERE iswon) g
       ON g.campaignid = k.id AND g.contactid = m.contactid
GROUP BY k.id
