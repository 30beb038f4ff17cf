WITH entries AS (
    SELECT org_id, true AS is_filing, (filed_on >= DATE '2024-07-01') IS TRUE AS is_new
    FROM (SELECT DISTINCT * FROM org_filings)
    UNION ALL
    SELECT org_id, false, (awarded_on >= DATE '2024-07-01') IS TRUE
    FROM (SELECT DISTINCT * FROM org_grants)
)
SELECT org_id, if(bool_and(is_new), 'inserted', 'updated') AS change_kind,
       count(*) FILTER (is_new AND is_filing) AS new_filings,
       count(*) FILTER (is_new AND NOT is_filing) AS new_grants,
       count(*) FILTER (is_filing) AS filing_count,
       count(*) FILTER (NOT is_filing) AS grant_count
FROM entries
WHERE org_id IS NOT NULL
GROUP BY org_id
HAVING bool_or(is_new)
