-- uses: bike_candidates, weather_candidates
SELECT 'bike' AS kind, row_id, place, feed_id, landed_at, landing_day,
       unreadable::STRUCT(name TEXT, form TEXT, raw TEXT)[] AS unreadable,
       station_id::TEXT AS station_id, api_request_at AS instant,
       [available_bikes, empty_docks, total_docks]::DOUBLE[] AS measures
FROM bike_candidates
UNION ALL
SELECT 'weather', row_id, place, feed_id, landed_at, landing_day, unreadable,
       station_id, observation_timestamp, [air_temperature, relative_humidity, precipitation]
FROM weather_candidates
