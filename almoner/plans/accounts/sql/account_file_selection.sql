SELECT file_id, account_code, file_name,
       count(account_code) OVER (PARTITION BY file_id) AS claim_count,
       regexp_matches(file_name, regexp_escape('account_' || account_code) || '([^A-Za-z0-9]|\z)') AS whole_code
FROM landed_files LEFT JOIN account_roster ON contains(file_name, 'account_' || account_code)
