-- uses: files
SELECT file_id AS row_id, feed_id, landed_at, folder_day AS landing_day,
       document ->> 'updated_at' AS updated_at, document ->> 'retCode' AS ret_code,
       json_transform(document -> 'retVal', '[{
           "sno": "TEXT", "sna": "TEXT", "sarea": "TEXT", "scity": "TEXT", "ar": "TEXT",
           "lat": "TEXT", "lng": "TEXT", "mday": "TEXT", "tot": "TEXT", "sbi": "TEXT",
           "bemp": "TEXT", "act": "TEXT", "sbi_detail": {"yb2": "TEXT", "eyb": "TEXT"}}]') AS retval
FROM files
WHERE kind = 'bike' AND document IS NOT NULL
