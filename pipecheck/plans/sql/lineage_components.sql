-- Weakly connected components: least id and size of each id's component.
WITH RECURSIVE
ok AS (SELECT manifest_id, project, generated_at, content FROM manifest_files
       WHERE content IS NOT NULL AND json_valid(content) AND json_type(content) = 'OBJECT'
         AND list_contains(json_keys(content), 'child_map')),
edges AS (
  SELECT DISTINCT manifest_id, parent, child FROM (
    SELECT manifest_id, e.key AS parent, unnest(e.value) AS child FROM (
      SELECT manifest_id, unnest(map_entries(json_transform(content->'child_map', '"MAP(VARCHAR, VARCHAR[])"'))) AS e FROM ok))
  WHERE child IS NOT NULL),
sec AS (
  SELECT manifest_id, 0 AS rank, json_transform(content->'nodes', '"MAP(VARCHAR, STRUCT(original_file_path VARCHAR, path VARCHAR))"') AS mp FROM ok
  UNION ALL
  SELECT manifest_id, 1, json_transform(content->'sources', '"MAP(VARCHAR, STRUCT(original_file_path VARCHAR, path VARCHAR))"') FROM ok),
entries AS (SELECT manifest_id, rank, unnest(map_entries(mp)) AS e, generate_subscripts(map_entries(mp), 1) AS ordinal
            FROM sec WHERE mp IS NOT NULL),
claims AS (SELECT manifest_id, rank, ordinal, e.key AS uid, unnest([e.value.original_file_path, e.value.path]) AS file_path FROM entries),
resolved AS (SELECT manifest_id, file_path, arg_min(uid, (rank, ordinal)) AS node_id FROM claims
             WHERE file_path IS NOT NULL GROUP BY manifest_id, file_path),
und AS (SELECT manifest_id, parent AS a, child AS b FROM edges UNION SELECT manifest_id, child, parent FROM edges),
ids AS (SELECT manifest_id, e.key AS node_id FROM entries UNION SELECT manifest_id, a FROM und),
conn(manifest_id, node_id, other) AS (
  SELECT manifest_id, node_id, node_id FROM ids
  UNION
  SELECT c.manifest_id, c.node_id, u.b FROM conn c JOIN und u ON u.manifest_id = c.manifest_id AND u.a = c.other),
comp AS (SELECT manifest_id, node_id, min(other) AS component FROM conn GROUP BY ALL)
SELECT manifest_id, node_id, component, CAST(count(*) OVER (PARTITION BY manifest_id, component) AS BIGINT) AS component_size
FROM comp
