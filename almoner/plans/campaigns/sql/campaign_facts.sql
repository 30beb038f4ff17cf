SELECT id, max(type) AS type, max(startdate) AS startdate, max(actualcost) AS cost
FROM crm_campaign
WHERE id IS NOT NULL
GROUP BY id
