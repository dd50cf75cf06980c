-- uses: bike_raw, bike_staged
SELECT DISTINCT station_id, station_name, district, address, latitude, longitude
FROM bike_staged
WHERE landing_day = (SELECT max(landing_day) FROM bike_raw)
