WITH campaigns AS (
    SELECT type AS campaign_type, year(startdate)::INT AS start_year, cost,
           (SELECT sum(amount) FROM crm_opportunity WHERE iswon AND campaignid = k.id) AS revenue
    FROM $campaign_facts k
)
SELECT CASE grouping(campaign_type, start_year) WHEN 0 THEN 'type_year' WHEN 1 THEN 'type' ELSE 'all' END AS grain,
       campaign_type, start_year,
       count(*) AS campaign_count,
       coalesce(sum(cost), 0) AS total_cost,
       coalesce(sum(revenue), 0) AS direct_revenue,
       if(total_cost > 0, 100 * (direct_revenue - total_cost)::DOUBLE / total_cost::DOUBLE, NULL) AS roi_percent
FROM campaigns
GROUP BY ROLLUP (campaign_type, start_year)
