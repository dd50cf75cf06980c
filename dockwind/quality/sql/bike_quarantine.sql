-- uses: bike_candidates
SELECT row_id AS snapshot_id, place AS entry_no, v.field AS field_name, v.raw AS raw_value,
       v.form AS expected_form, feed_id, count(*) AS copies
FROM (SELECT *, unnest(unreadable) AS v FROM bike_candidates)
GROUP BY ALL
