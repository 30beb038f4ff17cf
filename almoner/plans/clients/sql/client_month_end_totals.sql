WITH versions AS (
    SELECT client_code, coalesce(amount, 0) AS amount, last_day(valid_from) AS began, last_day(valid_to) AS ended
    FROM $client_record_history
),
months AS (SELECT DISTINCT client_code, unnest([began, ended]) AS month_end FROM versions),
totals AS (
    SELECT client_code, month_end,
           count(*) FILTER (ended IS NULL OR ended > month_end) AS record_count,
           coalesce(sum(amount) FILTER (ended IS NULL OR ended > month_end), 0) AS total_amount
    FROM months JOIN versions USING (client_code)
    WHERE began <= month_end
    GROUP BY ALL
)
SELECT client_code, month_end,
       record_count - lag(record_count, 1, 0) OVER earlier AS record_change,
       total_amount - lag(total_amount, 1, 0) OVER earlier AS amount_change,
       record_count, total_amount
FROM totals
WINDOW earlier AS (PARTITION BY client_code ORDER BY month_end)
