WITH donors AS (
    SELECT contactid AS contact_id, (DATE '2024-12-31' - max(closedate))::INT AS days_since_last_gift,
           count(*) AS gift_count, coalesce(sum(amount), 0) AS total_amount
    FROM $gifts_to_date
    GROUP BY contactid
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY days_since_last_gift DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY gift_count) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_amount) - 1) // count(*) OVER ())::INT AS monetary_score
FROM donors
