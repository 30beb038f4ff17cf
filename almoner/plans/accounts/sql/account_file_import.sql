WITH accounts AS (
    SELECT account_code, count(*) AS files, bool_or(malformed) AS failed, sum(row_count)::BIGINT AS records,
           list_sort(list_distinct(flatten(list(header)))) AS names
    FROM $account_claims JOIN $csv_file_summaries USING (file_id)
    GROUP BY account_code
)
SELECT account_code, 'prospects.account_' || account_code || '_raw_stg' AS target_table,
       CASE WHEN files IS NULL THEN 'no_files' WHEN failed THEN 'failed' ELSE 'loaded' END AS status,
       coalesce(files, 0) AS file_count,
       if(NOT failed, records, NULL) AS row_count,
       if(NOT failed, names, NULL) AS column_names
FROM account_roster LEFT JOIN accounts USING (account_code)
