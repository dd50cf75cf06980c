-- uses: files
WITH RECURSIVE nodes(feed_id, kind, folder_day, file_id, path, node) AS (
    SELECT feed_id, kind, folder_day, file_id, '', document FROM files WHERE kind IS NOT NULL
    UNION ALL
    SELECT feed_id, kind, folder_day, file_id,
           path || coalesce('.' || unnest(json_keys(node)), '[]'),
           unnest(if(json_type(node) = 'OBJECT', json_extract(node, '$.*'), json_extract(node,
                     '$[*]')))
    FROM nodes WHERE json_type(node) IN ('OBJECT', 'ARRAY')
), leaves AS (
    SELECT *, CASE json_type(node) WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'float'
                                   WHEN 'BOOLEAN' THEN 'boolean' ELSE 'integer' END AS leaf_type
    FROM nodes WHERE json_type(node) NOT IN ('OBJECT', 'ARRAY', 'NULL')
)
SELECT feed_id, kind, folder_day, path[2:] AS field_path,
       CASE WHEN count(DISTINCT leaf_type) = 1 THEN min(leaf_type)
            WHEN bool_and(leaf_type IN ('integer', 'float')) THEN 'float'
            ELSE 'string' END AS inferred_type,
       count(*) AS value_count, count(DISTINCT file_id) AS file_count
FROM leaves
GROUP BY ALL
