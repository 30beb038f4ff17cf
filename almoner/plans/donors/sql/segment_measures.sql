SELECT contactid AS contact_id, (DATE '2024-12-31' - max(closedate))::INT AS days_since_last_gift,
       count(*) AS gift_count, sum(amount) AS total_amount
FROM $gifts_to_date
WHERE amount > 0
GROUP BY contactid
