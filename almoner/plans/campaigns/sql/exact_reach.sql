SELECT CASE grouping(campaign_id, added_year) WHEN 1 THEN 'campaign' WHEN 2 THEN 'year' ELSE 'all' END AS grain,
       campaign_id, added_year, count(*) AS member_rows, count(DISTINCT contact_id) AS contacts
FROM (SELECT *, year(created_date)::INT AS added_year FROM $stage_campaign_members)
WHERE campaign_id IS NOT NULL AND contact_id IS NOT NULL AND added_year IS NOT NULL
GROUP BY GROUPING SETS ((campaign_id), (added_year), ())
