-- uses: weather_raw, weather_staged
SELECT DISTINCT station_id, station_name, county_name, town_name, station_altitude, latitude,
       longitude
FROM weather_staged
WHERE landing_day = (SELECT max(landing_day) FROM weather_raw)
