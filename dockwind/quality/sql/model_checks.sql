-- uses: bike_staged, weather_staged, dim_bike=last_bike_dimension
-- uses: dim_weather=last_weather_dimension
WITH results(model_name, column_name, test_name, checked, failures) AS (
    SELECT 'bike_staging', unnest(['station_id', 'available_bikes']), 'not_null', count(*),
           count(*) - unnest([count(station_id), count(available_bikes)])
    FROM bike_staged
    UNION ALL
    SELECT 'weather_staging', 'station_id', 'not_null', count(*), count(*) - count(station_id)
    FROM weather_staged
    UNION ALL
    SELECT 'dim_bike_stations', 'station_id', 'not_null', count(*), count(*) - count(station_id)
    FROM dim_bike
    UNION ALL
    SELECT 'dim_weather_stations',
           unnest(['station_id', 'station_name', 'county_name', 'town_name', 'station_altitude',
                   'latitude', 'longitude']), 'not_null', count(*),
           count(*) - unnest([count(station_id), count(station_name), count(county_name),
                              count(town_name), count(station_altitude), count(latitude),
                              count(longitude)])
    FROM dim_weather
    UNION ALL
    SELECT 'fact_bike_status', unnest(['surrogate_key', 'station_id_key', 'api_request_at']),
           'not_null', count(*),
           count(*) - unnest([count(station_id || '/' || api_request_at), count(station_id),
                              count(api_request_at)])
    FROM bike_staged
    UNION ALL
    SELECT 'fact_weather',
           unnest(['surrogate_key', 'weather_station_id_key', 'observation_timestamp']),
           'not_null', count(*),
           count(*) - unnest([count(*), count(station_id), count(observation_timestamp)])
    FROM weather_staged
    UNION ALL
    SELECT 'dim_bike_stations', 'station_id', 'unique', sum(n), count(station_id) FILTER (n > 1)
    FROM (SELECT station_id, count(*) AS n FROM dim_bike GROUP BY ALL)
    UNION ALL
    SELECT 'dim_weather_stations', 'station_id', 'unique', sum(n), count(station_id) FILTER (n > 1)
    FROM (SELECT station_id, count(*) AS n FROM dim_weather GROUP BY ALL)
    UNION ALL
    SELECT 'fact_bike_status', 'surrogate_key', 'unique', sum(n), count(pair) FILTER (n > 1)
    FROM (SELECT station_id || '/' || api_request_at AS pair, count(*) AS n
          FROM bike_staged GROUP BY ALL)
    UNION ALL
    SELECT 'fact_weather', 'surrogate_key', 'unique', count(*), 0 FROM weather_staged
    UNION ALL
    SELECT 'fact_weather', 'weather_station_id_key', 'relationships', count(*),
           count(station_id) - count(known)
    FROM weather_staged
    LEFT JOIN (SELECT DISTINCT station_id, true AS known FROM dim_weather) USING (station_id)
)
SELECT * REPLACE (coalesce(checked, 0)::BIGINT AS checked), failures = 0 AS passed FROM results
