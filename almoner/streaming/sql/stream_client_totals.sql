SELECT client_code, lower(trim(status, ' ')) AS status, count(*) AS record_count,
       coalesce(sum(amount), 0) AS total_amount
FROM $client_data_sync
GROUP BY ALL
