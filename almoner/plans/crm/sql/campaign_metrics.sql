SELECT m.campaign_id, count(DISTINCT m.contact_id) AS donors_acquired, coalesce(sum(amount), 0) AS revenue,
       coalesce(sum(amount) FILTER (g.campaign_id = m.campaign_id), 0) AS direct_revenue
FROM $responders m LEFT JOIN $won_gifts g USING (contact_id)
WHERE m.campaign_id IS NOT NULL
GROUP BY m.campaign_id
