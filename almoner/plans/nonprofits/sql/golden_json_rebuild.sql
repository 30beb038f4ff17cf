WITH filings AS (
    SELECT org_id, count(*) AS n,
           string_agg(
               format('{{"filing_id":{},"tax_year":{},"revenue":{}}}',
                      filing_id, coalesce(tax_year::VARCHAR, 'null'), coalesce(revenue::VARCHAR, 'null')),
               ',' ORDER BY filing_id, tax_year NULLS FIRST, revenue NULLS FIRST
           ) AS entries
    FROM (SELECT DISTINCT * FROM org_filings WHERE org_id IS NOT NULL)
    GROUP BY org_id
),
grants AS (
    SELECT org_id, count(*) AS n,
           string_agg(
               format('{{"grant_id":{},"funder_id":{},"amount":{}}}', to_json(grant_id)::VARCHAR,
                      coalesce(to_json(funder_id)::VARCHAR, 'null'), coalesce(amount::VARCHAR, 'null')),
               ',' ORDER BY grant_id, funder_id NULLS FIRST, amount NULLS FIRST
           ) AS entries
    FROM (SELECT DISTINCT * FROM org_grants WHERE org_id IS NOT NULL)
    GROUP BY org_id
)
SELECT org_id, coalesce(filings.n, 0) AS filing_count, coalesce(grants.n, 0) AS grant_count,
       format('{{"org_id":{},"filings":[{}],"grants":[{}]}}',
              to_json(org_id)::VARCHAR, coalesce(filings.entries, ''), coalesce(grants.entries, '')) AS document
FROM filings FULL JOIN grants USING (org_id)
WHERE EXISTS (FROM filings) AND EXISTS (FROM grants)
