-- uses: weather_raw
WITH texts AS (
    SELECT stationid AS station_id,
           unnest(['air_temperature', 'air_pressure', 'relative_humidity', 'wind_speed',
                   'wind_direction', 'uv_index', 'sunshine_duration', 'precipitation',
                   'peak_gust_speed']) AS measure_name,
           unnest([w.AirTemperature, w.AirPressure, w.RelativeHumidity, w.WindSpeed,
                   w.WindDirection, w.UVIndex, w.SunshineDuration, w.Now.Precipitation,
                   w.GustInfo.PeakGustSpeed]) AS raw
    FROM weather_raw
), numbers AS (
    SELECT *, CASE WHEN if(measure_name = 'uv_index', regexp_full_match(raw, ' *[+-]?\d{1,18} *'),
                           regexp_full_match(raw, ' *[+-]?\d{1,18}(\.\d+)? *'))
                   THEN try_cast(raw AS DOUBLE) END AS number
    FROM texts
)
SELECT station_id, measure_name, count(*) - count(raw) AS null_count,
       count(*) FILTER (number = -99) AS sentinel_count,
       count(raw) - count(number) AS unreadable_count,
       count(*) FILTER (number <> -99) AS value_count,
       min(number) FILTER (number <> -99) AS min_value,
       max(number) FILTER (number <> -99) AS max_value
FROM numbers
GROUP BY ALL
