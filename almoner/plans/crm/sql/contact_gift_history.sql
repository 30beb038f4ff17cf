WITH asks AS (
    SELECT *, sum(amount) FILTER (iswon) OVER (PARTITION BY contactid ORDER BY closedate NULLS LAST) AS so_far
    FROM crm_opportunity
)
SELECT c.id AS contact_id, c.lastname AS last_name, o.id AS opportunity_id, o.name AS opportunity_name,
       stagename AS stage_name, closedate AS close_date, amount, iswon AS is_won,
       if(closedate IS NULL, NULL, coalesce(so_far, 0)) AS giving_to_date
FROM crm_contact c LEFT JOIN asks o ON o.contactid = c.id
