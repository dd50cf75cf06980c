-- uses: bike_raw=bike_raw_from_files, weather_raw=weather_raw_from_files, all_candidates
WITH per_file AS (
    SELECT row_id AS file_id, count(*) AS candidates, count(*) FILTER (len(unreadable) > 0) AS bad
    FROM all_candidates GROUP BY row_id
), loads AS (
    SELECT *
    FROM (SELECT DISTINCT feed_id FROM files), (VALUES ('bike'), ('weather')) kinds(kind),
         (SELECT DISTINCT folder_day FROM files WHERE folder_day IS NOT NULL)
)
SELECT feed_id, kind, folder_day, count(file_id) AS file_count,
       count(file_id) FILTER (document IS NULL) AS malformed_files,
       coalesce(sum(bad), 0)::BIGINT AS unreadable_rows,
       CASE WHEN file_count = 0 THEN 'no_files'
            WHEN malformed_files > 0 THEN 'malformed'
            WHEN kind = 'weather' AND count(has_stations) = 0 THEN 'no_stations'
            WHEN unreadable_rows > 0 THEN 'unreadable'
            ELSE 'ok' END AS verdict,
       if(verdict = 'ok', coalesce(sum(candidates), 0), 0)::BIGINT AS loaded_rows,
       min(file_id) FILTER (document IS NULL OR bad > 0) AS first_bad_file_id
FROM loads
LEFT JOIN files USING (feed_id, kind, folder_day)
LEFT JOIN per_file USING (file_id)
LEFT JOIN (SELECT DISTINCT file_id, true AS has_stations FROM station_elements) USING (file_id)
GROUP BY feed_id, kind, folder_day
