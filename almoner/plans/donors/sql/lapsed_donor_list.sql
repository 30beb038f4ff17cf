WITH donors AS (
    SELECT contactid AS contact_id, last_gift_date,
           if(year(last_gift_date) = 2023, 'last_year', 'earlier') AS lapse_group,
           coalesce(sum(amount) FILTER (closedate = last_gift_date), 0) AS last_gift_amount,
           coalesce(sum(amount), 0) AS lifetime_amount
    FROM (SELECT *, max(closedate) OVER (PARTITION BY contactid) AS last_gift_date FROM $gifts_to_date)
    WHERE last_gift_date < DATE '2024-01-01' AND contactid IN (SELECT id FROM crm_contact)
    GROUP BY contactid, last_gift_date
)
SELECT *,
       (SELECT count(DISTINCT campaignid) FROM crm_campaign_member
        WHERE contactid = contact_id AND createddate::DATE > last_gift_date) AS campaigns_since
FROM donors
