-- uses: weather_staged, loaded_rows
SELECT s.*
FROM weather_staged s
SEMI JOIN loaded_rows l
  ON l.kind = 'weather' AND l.row_id = s.row_id AND l.place = s.place AND l.overwritten_on IS NULL
