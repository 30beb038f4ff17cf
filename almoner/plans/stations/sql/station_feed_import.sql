SELECT fetch_id, last_updated, station_id, bikes AS num_bikes_available, docks AS num_docks_available, last_reported,
       known.name, known.capacity, if(known.capacity > 0, bikes / known.capacity, NULL) AS fill_ratio
FROM $feed_elements LEFT JOIN $station_directory known USING (station_id)
WHERE object_name = 'station_status'
