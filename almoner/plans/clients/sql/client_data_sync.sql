SELECT client_code, record_id, change_id, amount, status, updated_at
FROM client_records
WHERE record_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY client_code, record_id ORDER BY updated_at DESC NULLS LAST, change_id DESC) = 1
    AND is_deleted IS NOT TRUE
