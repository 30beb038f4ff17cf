WITH headers AS (
    SELECT account_code, file_id, fields AS names,
           lag(file_id) OVER arrival AS previous_file_id, lag(fields) OVER arrival AS earlier
    FROM $account_claims JOIN $csv_records USING (file_id)
    WHERE record_no = 0 AND fields IS NOT NULL
    WINDOW arrival AS (PARTITION BY account_code ORDER BY landed_at, file_id)
)
SELECT account_code, file_id, previous_file_id,
       list_sort(list_distinct([name FOR name IN names IF name NOT IN earlier])) AS added,
       list_sort(list_distinct([name FOR name IN earlier IF name NOT IN names])) AS removed,
       [name FOR name, i IN names IF name IN earlier AND list_position(names, name) = i]
           <> [name FOR name, i IN earlier IF name IN names AND list_position(earlier, name) = i] AS reordered
FROM headers
WHERE names <> earlier
