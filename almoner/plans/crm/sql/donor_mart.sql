WITH metrics AS (
    SELECT c.id,
           coalesce(sum(g.amount), 0) AS amount,
           count(g.id) AS gifts,
           min(g.closedate) AS first_gift,
           max(g.closedate) AS last_gift,
           sum(g.amount)::DOUBLE / nullif(count(g.amount), 0) AS mean_gift,
           count(DISTINCT g.campaignid) AS campaigns
    FROM crm_contact c LEFT JOIN crm_opportunity g ON g.contactid = c.id AND g.iswon
    GROUP BY c.id
)
SELECT c.*,
       amount AS lifetime_giving_amount,
       gifts AS lifetime_gift_count,
       first_gift AS first_gift_date,
       last_gift AS last_gift_date,
       mean_gift AS avg_gift_amount,
       campaigns AS campaigns_supported,
       coalesce(gifts > 0, false) AS is_donor,
       round((DATE '2024-12-31' - first_gift)::DOUBLE / 365.25, 1) AS donor_tenure_years,
       coalesce(tier.label, '$10,000+') AS giving_tier,
       (DATE '2024-12-31' - last_gift)::INT AS days_since_last_gift,
       coalesce(category.label, 'Major Donor') AS donor_frequency_category
FROM $stage_contacts c
LEFT JOIN metrics ON metrics.id = c.contact_id
LEFT JOIN $giving_tier_ranges tier ON amount BETWEEN tier.low AND tier.high
LEFT JOIN $frequency_ranges category ON gifts BETWEEN category.low AND category.high
