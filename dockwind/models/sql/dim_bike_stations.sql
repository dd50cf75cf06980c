-- uses: bike_staged
SELECT DISTINCT station_id, station_name, district, address, latitude, longitude FROM bike_staged
