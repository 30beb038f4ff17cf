SELECT station_id, last_reported, bikes AS actual_bikes
FROM $station_readings
QUALIFY last_reported >= epoch(DATE '2024-12-06')
    AND min(last_reported) OVER (PARTITION BY station_id) < epoch(DATE '2024-12-06')
