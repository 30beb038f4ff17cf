-- The load log without the id and the time of the load, which differ from run to run.
SELECT account_code, file_id, file_name, 'prospects.account_' || account_code || '_raw_stg' AS target_table, row_count
FROM $account_claims JOIN $csv_file_summaries USING (file_id)
QUALIFY NOT bool_or(malformed) OVER (PARTITION BY account_code)
