-- uses: weather_staged
WITH observations AS (
    SELECT DISTINCT station_id, observation_timestamp, air_temperature, county_name
    FROM weather_staged
    WHERE station_id IS NOT NULL AND air_temperature IS NOT NULL
      AND landed_at BETWEEN observation_timestamp - INTERVAL 2 HOUR
                        AND observation_timestamp + INTERVAL 2 HOUR
)
SELECT county_name,
       time_bucket(INTERVAL 10 MINUTE, observation_timestamp) - INTERVAL (10 * back) MINUTE
           AS window_start,
       count(*) AS observation_count, min(air_temperature) AS min_temp,
       max(air_temperature) AS max_temp, avg(air_temperature) AS mean_temp
FROM observations, range(6) steps(back)
GROUP BY ALL
