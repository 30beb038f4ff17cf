WITH documents AS (
    SELECT *, stations IS NOT NULL AS readable,
           readable AND last_updated IS NOT NULL
               AND fetch_id > min(fetch_id) OVER (PARTITION BY area, object_name, last_updated, readable) AS repeated
    FROM $feed_documents
)
SELECT area, object_name, fetched_at::DATE AS fetch_date,
       count(*) AS fetch_count,
       count(*) FILTER (NOT readable) AS unreadable_count,
       count(*) FILTER (len(stations) = 0) AS empty_count,
       count(*) FILTER (repeated) AS repeat_count,
       coalesce(sum(len(stations)), 0)::BIGINT AS element_count,
       max(floor(epoch(fetched_at))::BIGINT - last_updated) FILTER (readable) AS max_delay_seconds
FROM documents
GROUP BY ALL
