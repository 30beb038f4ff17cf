WITH filings AS (
    SELECT org_id, tax_year AS funding_year, filing_id, revenue
    FROM org_filings
    QUALIFY row_number() OVER (PARTITION BY org_id, tax_year ORDER BY filed_on DESC NULLS LAST, filing_id DESC) = 1
),
grants AS (SELECT DISTINCT *, year(awarded_on)::INT AS funding_year FROM org_grants)
SELECT org_id, funding_year, filing_id, revenue,
       count(grant_id) AS grant_count, count(DISTINCT funder_id) AS funder_count,
       coalesce(sum(amount), 0) AS grant_amount,
       if(revenue > 0, grant_amount::DOUBLE / revenue::DOUBLE, NULL) AS grant_share
FROM filings FULL JOIN grants USING (org_id, funding_year)
WHERE org_id IS NOT NULL AND funding_year IS NOT NULL
GROUP BY org_id, funding_year, filing_id, revenue
