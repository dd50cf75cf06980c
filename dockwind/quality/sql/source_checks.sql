-- uses: source_values
WITH declared(table_name, column_name, test_name) AS (
    SELECT 'bike_snapshots', unnest(['updated_at', 'mday', 'sna', 'lng', 'sno']), 'not_null'
    UNION ALL
    SELECT 'weather_records', unnest(['StationId', 'StationName', 'DateTime', 'RelativeHumidity',
                                      'StationLatitude', 'StationLongitude']), 'not_null'
    UNION ALL
    SELECT 'weather_records', 'RelativeHumidity', 'between'
)
SELECT table_name, column_name, test_name, count(fails) AS checked,
       count(*) FILTER (fails) AS failures, failures = 0 AS passed
FROM declared LEFT JOIN source_values USING (table_name, column_name, test_name)
GROUP BY table_name, column_name, test_name
