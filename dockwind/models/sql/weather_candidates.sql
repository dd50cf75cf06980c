-- uses: weather_raw
-- Every WGS84 coordinate, typed as far as possible, with the list of its `unreadable` values.
SELECT row_id, line_no, place, feed_id, landed_at, landing_day,
       stationid AS station_id, stationname AS station_name,
       geoinfo.TownName AS town_name, geoinfo.CountyName AS county_name,
       nullif(try_cast(geoinfo.TownCode AS BIGINT), -99) AS town_code,
       nullif(try_cast(geoinfo.CountyCode AS BIGINT), -99) AS county_code,
       numbers['station_altitude'] AS station_altitude, c.CoordinateName AS coordinate_name,
       numbers['latitude'] AS latitude, numbers['longitude'] AS longitude,
       instants['observation_timestamp'] AS observation_timestamp,
       nullif(w.VisibilityDescription, '-99') AS visibility_description,
       numbers['air_temperature'] AS air_temperature, numbers['air_pressure'] AS air_pressure,
       numbers['relative_humidity'] AS relative_humidity, numbers['wind_speed'] AS wind_speed,
       numbers['wind_direction'] AS wind_direction,
       nullif(try_cast(w.UVIndex AS BIGINT), -99) AS uv_index,
       numbers['sunshine_duration'] AS sunshine_duration, numbers['precipitation'] AS precipitation,
       nullif(w.Weather, '-99') AS weather_description,
       numbers['daily_low_temp'] AS daily_low_temp,
       instants['daily_low_temp_at'] AS daily_low_temp_at,
       numbers['daily_high_temp'] AS daily_high_temp,
       instants['daily_high_temp_at'] AS daily_high_temp_at,
       numbers['peak_gust_speed'] AS peak_gust_speed, numbers['gust_direction'] AS gust_direction,
       instants['gust_occurred_at'] AS gust_occurred_at,
       numbers['max_10min_avg_wind_speed'] AS max_10min_avg_wind_speed,
       numbers['max_10min_avg_wind_direction'] AS max_10min_avg_wind_direction,
       instants['max_10min_avg_wind_at'] AS max_10min_avg_wind_at,
       list_filter(texts, lambda v: v.raw IS NOT NULL AND NOT
           CASE v.form
               WHEN 'integer' THEN regexp_full_match(v.raw, ' *[+-]?\d{1,18} *')
               WHEN 'number' THEN regexp_full_match(v.raw, ' *[+-]?\d{1,18}(\.\d+)? *')
               ELSE (v.raw = '-99' AND v.name <> 'observation_timestamp')
                   OR regexp_full_match(v.raw,
                   '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,9})?(Z|[+-]\d\d:[0-5]\d)')
                   AND try_cast(v.raw AS TIMESTAMPTZ) IS NOT NULL
           END) AS unreadable
FROM (
    SELECT *, [
               ('town_code', 'integer', geoinfo.TownCode),
               ('county_code', 'integer', geoinfo.CountyCode),
               ('station_altitude', 'number', geoinfo.StationAltitude),
               ('latitude', 'number', c.StationLatitude),
               ('longitude', 'number', c.StationLongitude),
               ('observation_timestamp', 'instant', obstime.DateTime),
               ('air_temperature', 'number', w.AirTemperature),
               ('air_pressure', 'number', w.AirPressure),
               ('relative_humidity', 'number', w.RelativeHumidity),
               ('wind_speed', 'number', w.WindSpeed),
               ('wind_direction', 'number', w.WindDirection),
               ('uv_index', 'integer', w.UVIndex),
               ('sunshine_duration', 'number', w.SunshineDuration),
               ('precipitation', 'number', w.Now.Precipitation),
               ('daily_low_temp', 'number', low.AirTemperature),
               ('daily_low_temp_at', 'instant', low.Occurred_at.DateTime),
               ('daily_high_temp', 'number', high.AirTemperature),
               ('daily_high_temp_at', 'instant', high.Occurred_at.DateTime),
               ('peak_gust_speed', 'number', w.GustInfo.PeakGustSpeed),
               ('gust_direction', 'number', w.GustInfo.Occurred_at.WindDirection),
               ('gust_occurred_at', 'instant', w.GustInfo.Occurred_at.DateTime),
               ('max_10min_avg_wind_speed', 'number', wind.WindSpeed),
               ('max_10min_avg_wind_direction', 'number', wind.Occurred_at.WindDirection),
               ('max_10min_avg_wind_at', 'instant', wind.Occurred_at.DateTime)
           ]::STRUCT(name TEXT, form TEXT, raw TEXT)[] AS texts,
           map_from_entries([(v.name, nullif(try_cast(v.raw AS DOUBLE), -99))
                             FOR v IN texts IF v.form = 'number']) AS numbers,
           map_from_entries([(v.name, make_timestamp(epoch_us(try_cast(v.raw AS TIMESTAMPTZ))))
                             FOR v IN texts IF v.form = 'instant']) AS instants
    FROM (SELECT *, w.DailyExtreme.DailyLow.TemperatureInfo AS low,
                 w.DailyExtreme.DailyHigh.TemperatureInfo AS high, w.Max10MinAverage AS wind,
                 unnest(geoinfo.Coordinates) AS c,
                 generate_subscripts(geoinfo.Coordinates, 1)::INT AS place
          FROM weather_raw)
    WHERE c.CoordinateName = 'WGS84')
