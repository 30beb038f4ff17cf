SELECT contact_id, close_date, amount, count(*) AS entry_count,
       min(opportunity_id) AS first_id, max(opportunity_id) AS last_id, sum(amount) - amount AS excess_amount
FROM $won_gifts
WHERE contact_id IS NOT NULL AND close_date IS NOT NULL AND amount IS NOT NULL
GROUP BY contact_id, close_date, amount
HAVING count(*) > 1
