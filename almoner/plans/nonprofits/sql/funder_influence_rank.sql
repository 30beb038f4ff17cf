WITH RECURSIVE edges AS (
    SELECT funder_id, org_id, sum(amount)::DOUBLE / (sum(sum(amount)) OVER (PARTITION BY funder_id))::DOUBLE AS share
    FROM (SELECT DISTINCT * FROM org_grants WHERE amount > 0 AND funder_id <> org_id)
    GROUP BY funder_id, org_id
),
nodes AS (
    SELECT id, id IN (SELECT funder_id FROM edges) AS funds, count(*) OVER () AS n
    FROM (SELECT funder_id AS id FROM edges UNION SELECT org_id FROM edges)
),
scores(step, id, funds, n, score) AS (
    SELECT 0, id, funds, n, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, id, funds, n, 0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(if(funds, 0, score)) OVER () / n)
    FROM scores
    LEFT JOIN (SELECT org_id, sum(score * share) AS inflow FROM edges JOIN scores ON id = funder_id GROUP BY org_id)
        ON org_id = id
    WHERE step < 20
)
SELECT id AS org_id, score, (SELECT count(*) FROM edges WHERE edges.org_id = id) AS funder_count
FROM scores
WHERE step = 20
