WITH versions AS (
    SELECT 'org_filings' AS source_name, org_id, n FROM (SELECT *, count(*) AS n FROM org_filings GROUP BY ALL)
    UNION ALL
    SELECT 'org_grants', org_id, n FROM (SELECT *, count(*) AS n FROM org_grants GROUP BY ALL)
),
counts AS (
    SELECT source_name,
           coalesce(sum(n), 0)::BIGINT AS row_count,
           coalesce(sum(n - 1), 0)::BIGINT AS copy_rows,
           count(n) - count(org_id) AS null_key_rows,
           count(org_id) AS usable_rows,
           count(DISTINCT org_id) AS org_count,
           count(DISTINCT org_id) FILTER (sources = 1) AS orgs_only_here
    FROM unnest(['org_filings', 'org_grants']) AS names(source_name)
    LEFT JOIN (SELECT *, count(DISTINCT source_name) OVER (PARTITION BY org_id) AS sources FROM versions)
        USING (source_name)
    GROUP BY source_name
)
SELECT *, min(usable_rows) OVER () > 0 AS may_rebuild FROM counts
