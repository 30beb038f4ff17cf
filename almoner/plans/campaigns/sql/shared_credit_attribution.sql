WITH pairs AS (
    SELECT campaign_id, contact_id, count(*) OVER (PARTITION BY contact_id) AS campaigns
    FROM $responders
    WHERE campaign_id IS NOT NULL AND contact_id IS NOT NULL
    GROUP BY campaign_id, contact_id
)
SELECT campaign_id, count(*) AS responders, count(*) FILTER (campaigns = 1) AS sole_responders,
       coalesce(sum(donor_total), 0) AS full_credit, coalesce(sum(donor_total::DOUBLE / campaigns), 0) AS shared_credit
FROM pairs LEFT JOIN $donor_totals USING (contact_id)
GROUP BY campaign_id
