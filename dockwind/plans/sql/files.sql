-- The landed files with their kind and folder day, null for strays, and their parsed body.
SELECT file_id, feed_id, file_path, make_timestamp(epoch_us(landed_at)) AS landed_at, body,
       try_strptime(regexp_extract(file_path, '^(bike|weather)_raw/(\d{4}/\d\d/\d\d)/[^/]+\.json$',
                 2),
                    '%Y/%m/%d')::DATE AS folder_day,
       CASE WHEN folder_day IS NOT NULL THEN split_part(file_path, '_', 1) END AS kind,
       CASE WHEN regexp_matches(body, '^\s*\{') THEN try_cast(body AS JSON) END AS document
FROM landed_files
