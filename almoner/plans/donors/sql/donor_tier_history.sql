WITH days AS (
    SELECT DISTINCT contactid, closedate,
           sum(coalesce(amount, 0)) OVER (PARTITION BY contactid ORDER BY closedate) AS total
    FROM crm_opportunity
    WHERE iswon AND contactid IS NOT NULL AND closedate IS NOT NULL
),
tiers AS (
    SELECT *, lag(label) OVER (PARTITION BY contactid ORDER BY closedate) AS previous_tier
    FROM days JOIN $giving_tier_ranges ON total BETWEEN low AND high
)
SELECT contactid AS contact_id, closedate AS valid_from,
       lead(closedate) OVER (PARTITION BY contactid ORDER BY closedate) AS valid_to,
       label AS giving_tier, previous_tier, total AS total_at_entry
FROM tiers
WHERE label IS DISTINCT FROM previous_tier
