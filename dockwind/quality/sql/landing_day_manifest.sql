-- uses: files
SELECT feed_id, kind, folder_day, folder_day + 1 AS run_date, count(*) AS file_count,
       coalesce(sum(strlen(body)), 0)::BIGINT AS total_bytes, min(file_path) AS first_path,
       max(file_path) AS last_path, max(landed_at) AS last_landed_at
FROM files
GROUP BY ALL
