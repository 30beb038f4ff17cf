WITH gifts AS (
    SELECT contactid, amount, year(closedate) AS y, min(year(closedate)) OVER (PARTITION BY contactid) AS cohort
    FROM $gifts_to_date
),
calendar AS (
    SELECT cohort, size, unnest(generate_series(cohort, 2024)) AS y
    FROM (SELECT cohort, count(DISTINCT contactid) AS size FROM gifts GROUP BY cohort)
),
years AS (
    SELECT cohort::INT AS cohort_year, (y - cohort)::INT AS years_since_first, size AS cohort_size,
           count(DISTINCT contactid) AS active_donors, coalesce(sum(amount), 0) AS year_amount
    FROM calendar LEFT JOIN gifts USING (cohort, y)
    GROUP BY ALL
)
SELECT *,
       (sum(year_amount) OVER (PARTITION BY cohort_year ORDER BY years_since_first))::DOUBLE / cohort_size
           AS cumulative_value_per_donor
FROM years
