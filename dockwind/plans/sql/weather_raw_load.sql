-- uses: weather_raw_from_files
SELECT landing_day AS load_day, row_id AS file_id, line_no,
       coalesce(len(geoinfo.Coordinates), 0)::INT AS coordinate_count,
       stationid AS station_id, stationname AS station_name, geoinfo.CountyName AS county_name,
       obstime.DateTime AS observation_timestamp, w.AirTemperature AS air_temperature,
       w.Now.Precipitation AS precipitation,
       w.DailyExtreme.DailyLow.TemperatureInfo.Occurred_at.DateTime AS daily_low_temp_at
FROM weather_raw_from_files
