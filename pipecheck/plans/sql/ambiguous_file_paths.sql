-- File paths claimed by two or more manifest entries, claimants in resolution order.
WITH m AS (SELECT manifest_id, content FROM manifest_files
           WHERE content IS NOT NULL AND json_valid(content) AND json_type(content) = 'OBJECT'),
sec AS (
  SELECT manifest_id, 0 AS rank, json_transform(content->'nodes', '"MAP(VARCHAR, STRUCT(original_file_path VARCHAR, path VARCHAR))"') AS mp FROM m
  UNION ALL
  SELECT manifest_id, 1, json_transform(content->'sources', '"MAP(VARCHAR, STRUCT(original_file_path VARCHAR, path VARCHAR))"') FROM m),
entries AS (SELECT manifest_id, rank, unnest(map_entries(mp)) AS e, generate_subscripts(map_entries(mp), 1) AS ordinal
            FROM sec WHERE mp IS NOT NULL),
claims AS (SELECT DISTINCT manifest_id, rank, ordinal, e.key AS uid, unnest([e.value.original_file_path, e.value.path]) AS file_path FROM entries),
firsts AS (SELECT manifest_id, file_path, uid, min((rank, ordinal)) AS pos FROM claims WHERE file_path IS NOT NULL GROUP BY ALL),
g AS (SELECT manifest_id, file_path, list(uid ORDER BY pos) AS ids FROM firsts GROUP BY ALL)
SELECT manifest_id, file_path, CAST(len(ids) AS INTEGER) AS n_entries, ids[1] AS chosen_id, ids
FROM g WHERE len(ids) >= 2
