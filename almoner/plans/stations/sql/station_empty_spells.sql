WITH readings AS (
    SELECT *,
           min(last_reported) FILTER (bikes > 0) OVER (PARTITION BY station_id ORDER BY last_reported DESC) AS ended_at
    FROM $station_readings
)
SELECT station_id, min(last_reported) AS started_at, ended_at, ended_at - started_at AS duration_seconds,
       count(*) AS reading_count
FROM readings
WHERE bikes = 0
GROUP BY station_id, ended_at
