-- Every fetched document; stations is null if it is unreadable.
SELECT * EXCLUDE (body, document),
       if(json_type(document, '$.last_updated') LIKE '%BIGINT', try_cast(document ->> '$.last_updated' AS BIGINT), NULL)
           AS last_updated,
       if(json_type(document, '$.data.stations') = 'ARRAY', document -> '$.data.stations[*]', NULL) AS stations
FROM (SELECT *, if(json_valid(body), body, NULL)::JSON AS document FROM station_feed)
