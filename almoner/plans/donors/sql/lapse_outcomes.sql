-- The rows that the lapse model scores.
SELECT contact_id, NOT bool_or(year(close_date) = 2024) AS lapsed
FROM $won_gifts
WHERE contact_id IS NOT NULL
GROUP BY contact_id
HAVING bool_or(year(close_date) = 2023)
