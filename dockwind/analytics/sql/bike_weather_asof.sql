-- uses: bike_readings, weather_readings, nearest_weather_station
WITH linked AS (
    SELECT station_id, api_request_at, available_bikes, empty_docks, weather_station_id
    FROM bike_readings JOIN nearest_weather_station USING (station_id)
), matched AS (
    SELECT l.station_id, api_request_at, observation_timestamp, air_temperature, relative_humidity,
           precipitation, weather_description
    FROM linked l ASOF JOIN weather_readings w
      ON w.station_id = weather_station_id AND api_request_at >= observation_timestamp
    WHERE observation_timestamp >= api_request_at - INTERVAL 60 MINUTE
)
SELECT * FROM linked LEFT JOIN matched USING (station_id, api_request_at)
