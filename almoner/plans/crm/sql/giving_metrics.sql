SELECT contactid AS contact_id,
       coalesce(sum(amount), 0) AS lifetime_giving_amount,
       count(id) AS lifetime_gift_count,
       min(closedate) AS first_gift_date,
       max(closedate) AS last_gift_date,
       sum(amount)::DOUBLE / nullif(count(amount), 0) AS avg_gift_amount,
       count(DISTINCT campaignid) AS campaigns_supported
FROM crm_opportunity
WHERE iswon AND contactid IS NOT NULL
GROUP BY contactid
