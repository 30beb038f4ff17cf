SELECT campaignid AS campaign_id, closedate AS gift_date, count(*) AS gift_count,
       coalesce(sum(amount), 0) AS total_amount, max(amount) AS largest_gift
FROM (SELECT DISTINCT * FROM crm_opportunity)
WHERE iswon AND campaignid IS NOT NULL AND closedate IS NOT NULL
GROUP BY ALL
