SELECT k.id AS campaign_id, k.name AS campaign_name, m.id AS campaign_member_id, m.contactid AS contact_id,
       m.status AS member_status, m.firstrespondeddate AS first_responded_date,
       (SELECT count(*) FROM crm_opportunity WHERE iswon AND contactid = m.contactid) AS gift_count,
       (SELECT coalesce(sum(amount), 0) FROM crm_opportunity WHERE iswon AND contactid = m.contactid) AS total_amount,
       (SELECT coalesce(sum(amount), 0) FROM crm_opportunity
        WHERE iswon AND contactid = m.contactid AND campaignid = k.id) AS direct_amount
FROM crm_campaign k JOIN crm_campaign_member m ON m.campaignid = k.id
WHERE m.hasresponded
