-- uses: weather_fact_rows=weather_staged
-- The fact without its surrogate key.
SELECT station_id AS weather_station_id_key, observation_timestamp, air_temperature, air_pressure,
       relative_humidity, wind_speed, precipitation, uv_index, sunshine_duration,
       weather_description, wind_direction, visibility_description, daily_low_temp, daily_high_temp
FROM weather_fact_rows
