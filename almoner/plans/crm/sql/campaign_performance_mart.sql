WITH measured AS (
    SELECT k.id, k.name, k.type, k.status, k.startdate, k.enddate, k.actualcost AS cost,
           count(DISTINCT m.contactid) AS donors,
           coalesce(sum(g.amount), 0) AS revenue,
           coalesce(sum(g.amount) FILTER (g.campaignid = k.id), 0) AS direct
    FROM crm_campaign k
    JOIN (FROM crm_campaign_member WHERE hasresponded) m ON m.campaignid = k.id
    LEFT JOIN (FROM crm_opportunity WHERE iswon) g ON g.contactid = m.contactid
    GROUP BY ALL
)
SELECT id AS campaign_id, name AS campaign_name, type AS campaign_type, status AS campaign_status,
       startdate AS start_date, enddate AS end_date,
       donors AS donors_acquired,
       revenue AS total_revenue_to_date,
       revenue::DOUBLE / nullif(donors, 0) AS avg_revenue_per_donor,
       direct AS direct_campaign_revenue,
       estimate AS estimated_total_lifetime_value,
       cost AS campaign_cost,
       revenue - coalesce(cost, 0) AS net_revenue_to_date,
       if(cost > 0, 100 * (revenue - cost)::DOUBLE / cost::DOUBLE, NULL) AS roi_percent,
       if(cost > 0, 100 * (estimate - cost) / cost::DOUBLE, NULL) AS projected_roi_percent
FROM (
    SELECT *, donors * (SELECT coalesce(avg_lifetime_value, 0) FROM $average_lifetime_value) AS estimate
    FROM measured
)
