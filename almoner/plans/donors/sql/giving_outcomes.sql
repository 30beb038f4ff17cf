-- The rows that the value forecast predicts.
SELECT contact_id, coalesce(sum(amount) FILTER (year(close_date) = 2024), 0) AS actual_amount
FROM $won_gifts
WHERE contact_id IS NOT NULL
GROUP BY contact_id
HAVING min(year(close_date)) < 2024
