WITH files AS (
    SELECT account_code, malformed, row_count,
           row_number() OVER (PARTITION BY account_code, file_name, content) = 1 AS handled
    FROM $account_claims JOIN $csv_file_summaries USING (file_id)
)
SELECT account_code,
       count(*) FILTER (handled AND NOT malformed) AS files_loaded,
       count(*) FILTER (handled AND malformed) AS files_rejected,
       count(*) FILTER (NOT handled) AS files_skipped,
       sum(if(handled AND NOT malformed, row_count, 0))::BIGINT AS rows_loaded
FROM files
GROUP BY account_code
