SELECT station_id, time_bucket(INTERVAL 6 HOUR, make_timestamp(last_reported * 1000000)) AS window_start,
       count(*) AS reading_count, count(*) FILTER (bikes = 0) AS empty_readings, avg(bikes) AS avg_bikes
FROM $station_readings
GROUP BY ALL
