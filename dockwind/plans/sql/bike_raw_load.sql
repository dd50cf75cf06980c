-- uses: bike_raw_from_files
SELECT landing_day AS load_day, row_id AS file_id, coalesce(place, 0)::INT AS entry_no, updated_at,
       ret_code, e.sno, e.sna, e.mday, e.sbi, e.bemp, e.tot, e.sbi_detail.eyb
FROM bike_raw_from_files
LEFT JOIN (SELECT row_id, unnest(retval) AS e, generate_subscripts(retval, 1) AS place
           FROM bike_raw_from_files) USING (row_id)
