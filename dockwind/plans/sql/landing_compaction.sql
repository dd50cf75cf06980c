-- uses: files
SELECT file_id, feed_id, kind, folder_day, file_path, landed_at,
       strlen(body) AS body_bytes, sha256(body) AS body_sha256
FROM files
WHERE kind IS NOT NULL
