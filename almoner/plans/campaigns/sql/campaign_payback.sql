WITH gifts AS (
    SELECT campaignid, closedate, amount, sum(amount) OVER (PARTITION BY campaignid ORDER BY closedate) AS so_far
    FROM crm_opportunity
    WHERE iswon AND closedate IS NOT NULL
)
SELECT id AS campaign_id, cost AS campaign_cost,
       coalesce(sum(amount), 0) AS direct_revenue,
       min(closedate) FILTER (so_far >= cost) AS payback_date,
       (payback_date - startdate)::INT AS days_to_payback
FROM $campaign_facts LEFT JOIN gifts ON campaignid = id
WHERE cost > 0
GROUP BY id, cost, startdate
