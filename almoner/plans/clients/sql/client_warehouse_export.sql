SELECT client_code, account_code, file_id,
       nullif(fields[list_position(header, 'record_id')], '') AS record_id,
       nullif(fields[list_position(header, 'full_name')], '') AS full_name,
       nullif(fields[list_position(header, 'email')], '') AS email,
       nullif(fields[list_position(header, 'zip')], '') AS zip,
       nullif(fields[list_position(header, 'gift_date')], '') AS gift_date,
       nullif(fields[list_position(header, 'amount')], '') AS amount,
       nullif(fields[list_position(header, 'status')], '') AS status
FROM $account_claims JOIN $well_formed_records USING (file_id)
WHERE exported AND NOT EXISTS (
    FROM account_roster JOIN $account_file_import outcomes USING (account_code)
    WHERE exported AND outcomes.status <> 'loaded'
)
