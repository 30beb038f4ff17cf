WITH gave AS (
    SELECT contactid, year(closedate) AS y, min(year(closedate)) OVER (PARTITION BY contactid) AS first_year
    FROM $gifts_to_date
    GROUP BY contactid, year(closedate)
)
SELECT coalesce(this.y, earlier.y + 1)::INT AS giving_year,
       count(this.y) AS donors,
       count(*) FILTER (this.y = this.first_year) AS new_donors,
       count(*) FILTER (this.y IS NOT NULL AND earlier.y IS NOT NULL) AS retained_donors,
       donors - new_donors - retained_donors AS reactivated_donors,
       count(*) FILTER (this.y IS NULL) AS lost_donors,
       retained_donors / nullif(count(earlier.y), 0) AS retention_rate
FROM gave this FULL JOIN gave earlier ON earlier.contactid = this.contactid AND earlier.y + 1 = this.y
WHERE coalesce(this.y, earlier.y + 1) <= 2024
GROUP BY giving_year
