WITH changes AS (
    SELECT *, {'amount': amount, 'status': status, 'deleted': is_deleted IS TRUE} AS state
    FROM client_records
    WHERE record_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY client_code, record_id, updated_at ORDER BY change_id DESC) = 1
),
effective AS (
    FROM changes
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY client_code, record_id ORDER BY updated_at)
)
SELECT client_code, record_id, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY client_code, record_id ORDER BY updated_at) AS valid_to,
       change_id, amount, status
FROM effective
QUALIFY is_deleted IS NOT TRUE
