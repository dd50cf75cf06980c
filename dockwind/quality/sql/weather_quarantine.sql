-- uses: weather_candidates
SELECT row_id AS record_id, place AS coordinate_no, v.name AS column_name, v.raw AS raw_value,
       v.form AS expected_form, station_id, count(*) AS copies
FROM (SELECT *, unnest(unreadable) AS v FROM weather_candidates)
GROUP BY ALL
