WITH people AS (
    SELECT coalesce(sum(amount), 0) AS total, count(g.id) AS gifts
    FROM (SELECT DISTINCT id FROM crm_contact WHERE id IS NOT NULL) c
    LEFT JOIN crm_opportunity g ON g.contactid = c.id AND g.iswon
    GROUP BY c.id
)
SELECT coalesce(tier.label, 'All') AS giving_tier,
       coalesce(category.label, 'All') AS donor_frequency_category,
       count(*) AS contact_count,
       coalesce(sum(total), 0) AS total_amount,
       sum(total)::DOUBLE / (SELECT nullif(sum(total), 0)::DOUBLE FROM people) AS amount_share
FROM people
JOIN $giving_tier_ranges tier ON total BETWEEN tier.low AND tier.high
JOIN $frequency_ranges category ON gifts BETWEEN category.low AND category.high
GROUP BY CUBE (tier.label, category.label)
