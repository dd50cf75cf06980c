-- uses: files
SELECT file_id, feed_id, file_path, landed_at, folder_day,
       unnest(stations) AS station, generate_subscripts(stations, 1)::INT AS line_no
FROM (SELECT *, document -> '$.cwaopendata.dataset.Station[*]' AS stations
      FROM files WHERE kind = 'weather')
