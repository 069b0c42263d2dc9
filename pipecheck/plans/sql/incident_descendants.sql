-- Every id downstream of each incident run's node, with its fewest-edge distance.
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
runs AS (SELECT DISTINCT i.run_id, r.manifest_id, r.node_id FROM incidents i
         JOIN resolved r ON i.manifest_id = r.manifest_id AND i.file_path = r.file_path),
roots AS (SELECT DISTINCT manifest_id, node_id AS root FROM runs),
reach(manifest_id, root, node, distance) USING KEY (manifest_id, root, node) AS (
  SELECT e.manifest_id, r.root, e.child, 1 FROM roots r JOIN edges e ON e.manifest_id = r.manifest_id AND e.parent = r.root
  UNION
  SELECT x.manifest_id, x.root, e.child, x.distance + 1 FROM reach x
  JOIN edges e ON e.manifest_id = x.manifest_id AND e.parent = x.node
  WHERE NOT EXISTS (SELECT 1 FROM recurring.reach q WHERE q.manifest_id = x.manifest_id AND q.root = x.root
                    AND q.node = e.child AND q.distance <= x.distance + 1))
SELECT runs.run_id, reach.node AS descendant,
       starts_with(reach.node, 'test.') OR starts_with(reach.node, 'unit_test.') AS is_test,
       CAST(reach.distance AS INTEGER) AS distance
FROM runs JOIN reach ON runs.manifest_id = reach.manifest_id AND runs.node_id = reach.root
