-- uses: station_elements
-- The spelling of `station_json` is open; compare it by value.
SELECT file_id, feed_id, line_no, 'weather_cleaned' || file_path[12:] AS cleaned_path,
       station ->> 'StationId' AS station_id, station ->> '$.ObsTime.DateTime' AS observed_text,
       coalesce(station::TEXT, 'null') AS station_json
FROM station_elements
