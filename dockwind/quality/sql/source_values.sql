-- uses: bike_raw, weather_raw
-- Every value that a source check looks at.
WITH entries AS (
    SELECT row_id, unnest(retval) AS e, generate_subscripts(retval, 1) AS place FROM bike_raw
), coordinates AS (
    SELECT row_id, unnest(geoinfo.Coordinates) AS c,
           generate_subscripts(geoinfo.Coordinates, 1) AS place
    FROM weather_raw
), named(table_name, row_id, element_no, column_name, raw_value) AS (
    SELECT 'bike_snapshots', row_id, 0, 'updated_at', updated_at FROM bike_raw
    UNION ALL
    SELECT 'bike_snapshots', row_id, place, unnest(['mday', 'sna', 'lng', 'sno']),
           unnest([e.mday, e.sna, e.lng, e.sno])
    FROM entries
    UNION ALL
    SELECT 'weather_records', row_id, 0,
           unnest(['StationId', 'StationName', 'DateTime', 'RelativeHumidity']),
           unnest([stationid, stationname, obstime.DateTime, w.RelativeHumidity])
    FROM weather_raw
    UNION ALL
    SELECT 'weather_records', row_id, place, unnest(['StationLatitude', 'StationLongitude']),
           unnest([c.StationLatitude, c.StationLongitude])
    FROM coordinates
)
SELECT *, 'not_null' AS test_name, raw_value IS NULL AS fails FROM named
UNION ALL
SELECT *, 'between', raw_value IS NOT NULL AND NOT (
           regexp_full_match(raw_value, ' *[+-]?\d{1,18}(\.\d+)? *')
           AND try_cast(raw_value AS DOUBLE) BETWEEN 0 AND 100)
FROM named WHERE column_name = 'RelativeHumidity'
