WITH records AS (
    SELECT account_code,
           nullif(fields[list_position(header, 'record_id')], '') AS record_id,
           lower(trim(nullif(fields[list_position(header, 'email')], ''), ' ')) AS email,
           nullif(fields[list_position(header, 'gift_date')], '') AS gift_date,
           nullif(fields[list_position(header, 'amount')], '') AS amount
    FROM $account_claims JOIN $well_formed_records USING (file_id)
)
SELECT account_code, rule, row_count, failures
FROM (
    SELECT account_code, count(*) AS row_count,
           count(*) FILTER (record_id IS NULL) AS no_record_id,
           count(*) FILTER (NOT contains(email, '@') OR email = 'unknown@mail.example') AS email_unusable,
           count(gift_date) - count(*) FILTER (try_cast(gift_date AS DATE)::VARCHAR = gift_date) AS date_unreadable,
           count(*) FILTER (NOT regexp_full_match(amount, '-?[0-9]{1,16}(\.[0-9]{1,2})?')) AS amount_unreadable
    FROM records
    GROUP BY account_code
) UNPIVOT (failures FOR rule IN (COLUMNS(* EXCLUDE (account_code, row_count))))
