WITH filings AS (
    SELECT org_id, count(*) AS n, max(tax_year) AS latest_tax_year,
           first(revenue ORDER BY tax_year DESC NULLS LAST, filing_id DESC) AS latest_revenue
    FROM (SELECT DISTINCT * FROM org_filings WHERE org_id IS NOT NULL)
    GROUP BY org_id
),
funders AS (
    SELECT org_id, funder_id, count(*) AS n, coalesce(sum(amount), 0) AS amount
    FROM (SELECT DISTINCT * FROM org_grants WHERE org_id IS NOT NULL)
    GROUP BY ALL
)
SELECT org_id, coalesce(filings.n, 0) AS filing_count, latest_tax_year, latest_revenue,
       coalesce(sum(funders.n), 0)::BIGINT AS grant_count,
       count(funder_id) AS funder_count,
       coalesce(sum(amount), 0) AS grant_amount,
       first(funder_id ORDER BY amount DESC, funder_id) FILTER (funder_id IS NOT NULL) AS top_funder_id
FROM filings FULL JOIN funders USING (org_id)
WHERE EXISTS (FROM filings) AND EXISTS (FROM funders)
GROUP BY ALL
