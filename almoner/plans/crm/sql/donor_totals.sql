SELECT contactid AS contact_id, count(*) AS gift_count, sum(amount) AS donor_total
FROM crm_opportunity
WHERE iswon
GROUP BY contactid
