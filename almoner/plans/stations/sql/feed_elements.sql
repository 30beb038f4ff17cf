-- Every element of every readable list. A value's JSON text shows its type.
WITH elements AS (
    SELECT object_name, fetch_id, last_updated, unnest(stations) AS e, generate_subscripts(stations, 1) AS position
    FROM $feed_documents
),
texts AS (
    SELECT * EXCLUDE e, e -> 'station_id' AS station_id, e -> 'name' AS name, e -> 'lat' AS lat, e -> 'lon' AS lon,
           e -> 'num_bikes_available' AS bikes, e -> 'num_docks_available' AS docks, e -> 'capacity' AS capacity,
           e -> 'is_renting' AS is_renting, e -> 'last_reported' AS last_reported
    FROM elements
)
SELECT object_name, fetch_id, last_updated, position,
       if(json_type(station_id) = 'VARCHAR', station_id ->> '$', NULL) AS station_id,
       if(json_type(name) = 'VARCHAR', name ->> '$', NULL) AS name,
       try_cast(COLUMNS(['lat', 'lon']) || '' AS DOUBLE),
       try_cast(regexp_extract(COLUMNS(['bikes', 'docks', 'capacity', 'is_renting']), '\A-?\d+\z') AS INT),
       try_cast(regexp_extract(last_reported, '\A-?\d+\z') AS BIGINT) AS last_reported
FROM texts
