-- uses: weather_raw=weather_raw_from_files, fact_weather_merge
SELECT * EXCLUDE (record_id, first_landed_at), record_id AS file_id FROM fact_weather_merge
