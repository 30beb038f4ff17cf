WITH RECURSIVE edges AS (SELECT DISTINCT funder_id, org_id FROM org_grants WHERE funder_id <> org_id),
reached(id, depth, origin_id) USING KEY (id) AS (
    SELECT DISTINCT funder_id, 0, funder_id FROM edges WHERE funder_id NOT IN (SELECT org_id FROM edges)
    UNION ALL
    SELECT org_id, min(depth) + 1, min(origin_id)
    FROM reached JOIN edges ON funder_id = id
    WHERE org_id NOT IN (SELECT id FROM recurring.reached)
    GROUP BY org_id
)
SELECT org_id, depth, origin_id
FROM (SELECT org_id FROM edges UNION SELECT funder_id FROM edges) LEFT JOIN reached ON id = org_id
