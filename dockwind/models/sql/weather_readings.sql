-- uses: weather_staged
SELECT *, (observation_timestamp + INTERVAL 8 HOUR)::DATE AS local_day,
       date_trunc('hour', observation_timestamp) AS hour_start,
       min(landed_at) OVER (PARTITION BY station_id, observation_timestamp) AS first_landed_at
FROM weather_staged
WHERE station_id IS NOT NULL AND observation_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, observation_timestamp
                           ORDER BY landed_at DESC, row_id DESC, line_no DESC, place DESC) = 1
