WITH donors AS (
    SELECT campaignid, count(*) OVER donor AS gifts, sum(amount) OVER donor AS total
    FROM crm_opportunity
    WHERE iswon AND contactid IS NOT NULL
    WINDOW donor AS (PARTITION BY contactid)
    QUALIFY row_number() OVER (
        PARTITION BY contactid ORDER BY closedate NULLS LAST, id NULLS LAST, campaignid NULLS LAST
    ) = 1
)
SELECT campaignid AS campaign_id, count(*) AS new_donors, count(*) FILTER (gifts > 1) AS repeat_donors,
       coalesce(sum(total), 0) AS lifetime_amount, lifetime_amount::DOUBLE / new_donors AS avg_lifetime_value
FROM donors
GROUP BY campaignid
