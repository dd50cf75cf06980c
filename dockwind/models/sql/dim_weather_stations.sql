-- uses: weather_staged
SELECT DISTINCT station_id, station_name, county_name, town_name, station_altitude, latitude,
       longitude
FROM weather_staged
