WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest
    FROM pages
), grouped AS (
    SELECT *, max(page_id) OVER (PARTITION BY payload_digest) AS response_id,
           payload_bytes >= 1000 AND page_id IS DISTINCT FROM response_id AS is_revisit
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN is_revisit THEN response_id END AS refers_to
FROM grouped
