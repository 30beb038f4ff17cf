WITH portfolios AS (
    SELECT funder_id, org_id, count(*) OVER (PARTITION BY funder_id) AS size
    FROM org_grants
    WHERE funder_id IS NOT NULL AND org_id IS NOT NULL
    GROUP BY funder_id, org_id
)
SELECT a.funder_id AS funder_a, b.funder_id AS funder_b, count(*) AS shared_recipients,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM portfolios a JOIN portfolios b ON a.org_id = b.org_id AND a.funder_id < b.funder_id
GROUP BY a.funder_id, b.funder_id, a.size, b.size
HAVING jaccard >= 0.5
