WITH gifts AS (
    SELECT contactid, amount, date_trunc('month', closedate)::DATE AS month,
           year(closedate) * 12 + month(closedate)
               - dense_rank() OVER (PARTITION BY contactid ORDER BY date_trunc('month', closedate)) AS streak
    FROM $gifts_to_date
)
SELECT contactid AS contact_id, min(month) AS first_month, max(month) AS last_month,
       count(DISTINCT month)::INT AS month_count, count(*) AS gift_count, coalesce(sum(amount), 0) AS total_amount,
       last_month = DATE '2024-12-01' AS is_current
FROM gifts
GROUP BY contactid, streak
HAVING month_count >= 3
