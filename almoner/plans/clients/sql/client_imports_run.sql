SELECT client_code, count(*) AS account_count,
       coalesce(list(account_code ORDER BY account_code) FILTER (status <> 'loaded'), []) AS failed_accounts,
       bool_and(status = 'loaded') AS succeeded,
       sum(if(status = 'loaded', file_count, 0))::BIGINT AS files_loaded,
       sum(coalesce(row_count, 0))::BIGINT AS rows_loaded
FROM account_roster JOIN $account_file_import USING (account_code)
GROUP BY client_code
