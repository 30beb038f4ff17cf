WITH spans AS (
    SELECT station_id, bikes, last_reported AS since,
           least(lead(last_reported) OVER (PARTITION BY station_id ORDER BY last_reported), last_reported + 7200)
               AS until,
           CASE WHEN is_renting = 0 THEN 'closed' WHEN bikes = 0 THEN 'empty' WHEN docks = 0 THEN 'full' ELSE 'ok' END
               AS state
    FROM $station_readings
),
days AS (
    SELECT *, least(until, (day + 1) * 86400) - greatest(since, day * 86400) AS seconds
    FROM (SELECT *, unnest(generate_series(since // 86400, (until - 1) // 86400)) AS day FROM spans)
)
SELECT station_id, DATE '1970-01-01' + day::INT AS service_date,
       sum(if(state = 'closed', seconds, 0))::BIGINT AS closed_seconds,
       sum(if(state = 'empty', seconds, 0))::BIGINT AS empty_seconds,
       sum(if(state = 'full', seconds, 0))::BIGINT AS full_seconds,
       sum(if(state = 'ok', seconds, 0))::BIGINT AS ok_seconds,
       if(capacity > 0, sum(bikes * seconds) / sum(seconds) / capacity, NULL) AS avg_fill
FROM days LEFT JOIN $station_directory USING (station_id)
GROUP BY station_id, day, capacity
