WITH versions AS (
    SELECT client_code, account_code, file_id, record_no,
           list_transform(
               ['record_id', 'full_name', 'email', 'gift_date', 'amount', 'status'],
               lambda name: nullif(trim(fields[list_position(header, name)], ' '), '')
           ) AS texts
    FROM $account_claims JOIN $well_formed_records USING (file_id)
    WHERE account_code IN (SELECT account_code FROM $account_file_import WHERE status = 'loaded')
)
SELECT client_code, account_code, texts[1] AS record_id,
       count(*) OVER (PARTITION BY account_code, texts[1]) AS version_count,
       file_id, texts[2] AS full_name, texts[3] AS email,
       if(regexp_full_match(texts[4], '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}') AND NOT contains(texts[4], '0000'),
          try_strptime(texts[4], ['%Y-%m-%d', '%m/%d/%Y'])::DATE, NULL) AS gift_date,
       try_cast(regexp_extract(translate(texts[5], '$,', ''), '\A-?\d{1,16}(\.\d\d?)?\z') AS DECIMAL(18, 2)) AS amount,
       lower(texts[6]) AS status
FROM versions
WHERE texts[1] <> 'NA'
QUALIFY row_number() OVER (PARTITION BY account_code, texts[1] ORDER BY file_id DESC, record_no DESC) = 1
