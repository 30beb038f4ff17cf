WITH readings AS (
    SELECT *, bikes - lag(bikes) OVER (PARTITION BY station_id ORDER BY last_reported) AS change
    FROM $station_readings
)
SELECT station_id, make_timestamp(last_reported * 1000000)::DATE AS report_date, count(*) AS reading_count,
       sum(if(change > 0, change, 0))::BIGINT AS bikes_in, sum(if(change < 0, -change, 0))::BIGINT AS bikes_out,
       min(bikes) AS min_bikes, max(bikes) AS max_bikes
FROM readings
GROUP BY ALL
