-- The marts are not consulted: their totals must follow from how often each gift is counted.
WITH credits AS (
    SELECT m.contactid, m.campaignid FROM crm_campaign_member m JOIN crm_campaign k ON k.id = m.campaignid
    WHERE m.hasresponded
),
gifts AS (
    SELECT amount,
           (SELECT count(*) * count(*) FROM crm_contact c WHERE c.id = g.contactid) AS lifetime_giving_amount,
           (SELECT count(*) FROM credits c WHERE c.contactid = g.contactid) AS total_revenue_to_date,
           (SELECT count(*) FROM credits c WHERE c.contactid = g.contactid AND c.campaignid = g.campaignid)
               AS direct_campaign_revenue
    FROM crm_opportunity g
    WHERE iswon
)
SELECT measure, coalesce(sum(amount), 0) AS source_amount,
       count(*) FILTER (weight = 0) AS missed_gifts, coalesce(sum(amount) FILTER (weight = 0), 0) AS missed_amount,
       count(*) FILTER (weight > 1) AS multiplied_gifts,
       coalesce(sum(amount * (weight - 1)) FILTER (weight > 1), 0) AS excess_amount,
       coalesce(sum(amount * weight), 0) AS mart_amount
FROM (SELECT unnest(['lifetime_giving_amount', 'total_revenue_to_date', 'direct_campaign_revenue']) AS measure)
LEFT JOIN (FROM gifts UNPIVOT (weight FOR measure IN (COLUMNS(* EXCLUDE amount)))) USING (measure)
GROUP BY measure
