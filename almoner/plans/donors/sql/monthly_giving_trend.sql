-- Every gift is copied to its own month and the twelve after it.
WITH copies AS (
    SELECT type, contactid, amount, age, (date_trunc('month', closedate) + to_months(age::INT))::DATE AS month_start
    FROM (SELECT *, unnest(generate_series(0, 12)) AS age FROM crm_opportunity WHERE iswon AND closedate IS NOT NULL)
)
SELECT type AS gift_type, month_start,
       count(*) FILTER (age = 0) AS gift_count,
       count(DISTINCT contactid) FILTER (age = 0) AS donor_count,
       sum(coalesce(amount, 0)) FILTER (age = 0) AS total_amount,
       sum(coalesce(amount, 0)) FILTER (age = 12) AS prior_year_amount,
       sum(coalesce(amount, 0)) FILTER (age < 12) AS trailing_amount,
       count(DISTINCT contactid) FILTER (age < 12) AS trailing_donors
FROM copies
GROUP BY type, month_start
HAVING gift_count > 0
