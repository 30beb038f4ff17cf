FROM $feed_elements
WHERE object_name = 'station_status' AND station_id IS NOT NULL AND last_reported > 0 AND bikes >= 0
QUALIFY row_number() OVER (PARTITION BY station_id, last_reported ORDER BY fetch_id DESC, position DESC) = 1
