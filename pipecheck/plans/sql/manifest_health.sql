-- Whether lineage can be computed from each manifest, with entry and edge counts.
WITH m AS (
  SELECT manifest_id, project, content,
         CASE WHEN content IS NULL THEN 'missing'
              WHEN NOT json_valid(content) OR json_type(content) <> 'OBJECT' THEN 'corrupt'
              WHEN NOT list_contains(json_keys(content), 'child_map') THEN 'no_child_map'
              ELSE 'ok' END AS status
  FROM manifest_files),
e AS (
  SELECT manifest_id, count(DISTINCT (parent, child)) AS n FROM (
    SELECT manifest_id, e.key AS parent, unnest(e.value) AS child FROM (
      SELECT manifest_id, unnest(map_entries(json_transform(content->'child_map', '"MAP(VARCHAR, VARCHAR[])"'))) AS e
      FROM m WHERE status = 'ok'))
  WHERE child IS NOT NULL GROUP BY manifest_id)
SELECT m.manifest_id, project, status,
       CASE WHEN status IN ('ok', 'no_child_map') THEN CAST(coalesce(len(json_keys(content, '$.nodes')), 0) AS BIGINT) END AS n_nodes,
       CASE WHEN status IN ('ok', 'no_child_map') THEN CAST(coalesce(len(json_keys(content, '$.sources')), 0) AS BIGINT) END AS n_sources,
       CASE WHEN status = 'ok' THEN CAST(coalesce(e.n, 0) AS BIGINT) END AS n_edges
FROM m LEFT JOIN e ON m.manifest_id = e.manifest_id
