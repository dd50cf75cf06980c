-- uses: weather_staged
SELECT county_name, landing_day, count(*) AS row_count, count(DISTINCT station_id) AS stations,
       count(DISTINCT (station_id, observation_timestamp)) AS observations
FROM weather_staged
WHERE station_id IS NOT NULL AND observation_timestamp IS NOT NULL
GROUP BY county_name, ROLLUP (landing_day)
