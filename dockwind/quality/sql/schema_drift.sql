-- uses: files, json_schema_inference
WITH steps AS (
    SELECT feed_id, kind, folder_day,
           lag(folder_day) OVER (PARTITION BY feed_id, kind ORDER BY folder_day) AS previous_day
    FROM (SELECT DISTINCT feed_id, kind, folder_day FROM files
          WHERE kind IS NOT NULL AND document IS NOT NULL)
    QUALIFY previous_day IS NOT NULL
), old_fields AS (
    SELECT s.*, field_path, inferred_type AS old_type
    FROM steps s JOIN json_schema_inference i
      ON i.feed_id = s.feed_id AND i.kind = s.kind AND i.folder_day = s.previous_day
), new_fields AS (
    SELECT steps.*, field_path, inferred_type AS new_type
    FROM steps JOIN json_schema_inference USING (feed_id, kind, folder_day)
)
SELECT feed_id, kind, folder_day, field_path, previous_day,
       CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed'
            ELSE 'retyped' END AS change_type, old_type, new_type
FROM old_fields FULL JOIN new_fields USING (feed_id, kind, folder_day, previous_day, field_path)
WHERE old_type IS DISTINCT FROM new_type
