-- Distinct parent-child pairs of every usable manifest's child map.
WITH m AS (SELECT manifest_id, json_transform(content->'child_map', '"MAP(VARCHAR, VARCHAR[])"') AS cm
           FROM manifest_files
           WHERE content IS NOT NULL AND json_valid(content) AND json_type(content) = 'OBJECT'
             AND list_contains(json_keys(content), 'child_map')),
p AS (SELECT manifest_id, unnest(map_entries(cm)) AS e FROM m WHERE cm IS NOT NULL),
c AS (SELECT manifest_id, e.key AS parent, unnest(e.value) AS child FROM p)
SELECT DISTINCT manifest_id, parent, child FROM c WHERE child IS NOT NULL
