-- uses: weather_staged
SELECT station_id, station_name, county_name, town_name, station_altitude, latitude, longitude,
       min(observation_timestamp) OVER station AS first_seen_at,
       observation_timestamp AS last_seen_at, max(landing_day) OVER station AS last_landing_day
FROM weather_staged
WHERE station_id IS NOT NULL AND observation_timestamp IS NOT NULL
WINDOW station AS (PARTITION BY station_id)
QUALIFY row_number() OVER (station ORDER BY observation_timestamp DESC, landed_at DESC,
                           row_id DESC, place DESC) = 1
