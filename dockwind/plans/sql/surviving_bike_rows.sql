-- uses: bike_staged, loaded_rows
SELECT s.*
FROM bike_staged s
SEMI JOIN loaded_rows l
  ON l.kind = 'bike' AND l.row_id = s.row_id AND l.place = s.place AND l.overwritten_on IS NULL
