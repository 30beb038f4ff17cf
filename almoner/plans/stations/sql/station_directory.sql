WITH elements AS (FROM $feed_elements WHERE station_id IS NOT NULL),
newest AS (
    SELECT station_id, name, capacity, lat, lon, count(DISTINCT capacity) OVER (PARTITION BY station_id) AS capacities
    FROM elements
    WHERE object_name = 'station_information'
    QUALIFY row_number() OVER (
        PARTITION BY station_id ORDER BY last_updated DESC NULLS LAST, fetch_id DESC, position DESC
    ) = 1
)
SELECT station_id, name, capacity, lat, lon, capacities IS NOT NULL AS has_information,
       reports IS NOT NULL AS has_status, coalesce(capacities, 0) AS capacity_values
FROM newest
FULL JOIN (SELECT DISTINCT station_id, true AS reports FROM elements WHERE object_name = 'station_status')
    USING (station_id)
