SELECT m.id AS campaign_member_id, g.id AS opportunity_id, campaignid AS campaign_id, contactid AS contact_id,
       amount, (closedate - firstrespondeddate)::INT AS days_to_gift
FROM crm_campaign_member m JOIN crm_opportunity g USING (campaignid, contactid)
WHERE hasresponded AND iswon AND days_to_gift BETWEEN 0 AND 30
