WITH hourly AS (
    SELECT station_id, last_reported // 3600 * 3600 AS hour_start, bikes, is_renting
    FROM $station_readings
    QUALIFY row_number() OVER (PARTITION BY station_id, hour_start ORDER BY last_reported DESC) = 1
),
placed AS (
    SELECT hourly.*, lat, lon
    FROM hourly LEFT JOIN (FROM $station_directory WHERE abs(lat) <= 90 AND abs(lon) <= 180) USING (station_id)
),
walks AS (
    SELECT a.station_id, hour_start, b.station_id AS other,
           2 * 6371000 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ^ 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2))) AS metres
    FROM (FROM placed WHERE lat IS NOT NULL AND bikes = 0) a
    JOIN (FROM placed WHERE lat IS NOT NULL AND bikes > 0 AND is_renting = 1) b USING (hour_start)
)
SELECT station_id, hour_start, count(other) AS alternative_count,
       first(other ORDER BY metres, other) AS nearest_station_id, min(metres) AS distance_m
FROM hourly LEFT JOIN (FROM walks WHERE metres <= 1000) USING (station_id, hour_start)
WHERE bikes = 0
GROUP BY ALL
