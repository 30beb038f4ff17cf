SELECT station_id, fetch_id, last_reported, bikes AS num_bikes_available, docks AS num_docks_available,
       CASE WHEN is_renting = 0 THEN 'closed' WHEN bikes = 0 THEN 'empty' WHEN docks = 0 THEN 'full' ELSE 'ok' END
           AS availability
FROM $station_readings
QUALIFY last_reported = max(last_reported) OVER (PARTITION BY station_id)
