-- Node and source entries of every parseable manifest, with their document position.
WITH m AS (SELECT manifest_id, content FROM manifest_files
           WHERE content IS NOT NULL AND json_valid(content) AND json_type(content) = 'OBJECT'),
s AS (
  SELECT manifest_id, 'nodes' AS section,
         json_transform(content->'nodes', '"MAP(VARCHAR, STRUCT(original_file_path VARCHAR, path VARCHAR, resource_type VARCHAR))"') AS mp
  FROM m
  UNION ALL
  SELECT manifest_id, 'sources',
         json_transform(content->'sources', '"MAP(VARCHAR, STRUCT(original_file_path VARCHAR, path VARCHAR, resource_type VARCHAR))"')
  FROM m),
e AS (SELECT manifest_id, section, unnest(map_entries(mp)) AS entry, generate_subscripts(map_entries(mp), 1) AS i
      FROM s WHERE mp IS NOT NULL)
SELECT manifest_id, section, CAST(i - 1 AS INTEGER) AS ordinal, entry.key AS uid,
       entry.value.original_file_path AS original_file_path, entry.value.path AS path,
       entry.value.resource_type AS resource_type
FROM e
