-- Tier, status and approver of every incident run.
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
runs AS (SELECT DISTINCT run_id, issue_id, runbook, diagnosis, manifest_id, file_path, opened_at FROM incidents),
books AS (SELECT regexp_extract(path, '^runbooks/([^/]+)\.md$', 1) AS issue_id, content FROM runbook_files
          WHERE regexp_matches(path, '^runbooks/([^/]+)\.md$')),
att AS (SELECT DISTINCT run_id, attempt_no, proposed_fix,
               coalesce(starts_with(test_result, 'PASS'), false) AND coalesce(starts_with(semantic_result, 'PASS'), false) AS passed
        FROM fix_attempts),
per AS (SELECT run_id, min(attempt_no) FILTER (WHERE passed) AS first_pass,
               arg_min(proposed_fix, attempt_no) FILTER (WHERE passed) AS fix,
               bool_or(attempt_no = 3) AS has_last, max(attempt_no) AS max_no
        FROM att GROUP BY run_id),
o AS (SELECT r.run_id, r.issue_id, r.diagnosis, r.manifest_id, r.file_path, r.opened_at,
             length(coalesce(r.runbook, b.content, '')) > 0 AS has_runbook,
             CASE WHEN p.first_pass <= 3 THEN 'fixed' WHEN p.has_last THEN 'gave_up' ELSE 'running' END AS outcome,
             CASE WHEN p.first_pass <= 3 THEN p.first_pass WHEN p.has_last THEN 3 ELSE coalesce(p.max_no, 0) END AS attempts,
             CASE WHEN p.first_pass <= 3 THEN lower(p.fix) END AS fix
      FROM runs r LEFT JOIN books b ON r.issue_id = b.issue_id LEFT JOIN per p ON r.run_id = p.run_id),
res AS (SELECT o.*, rv.node_id FROM o LEFT JOIN resolved rv ON o.manifest_id = rv.manifest_id AND o.file_path = rv.file_path),
roots AS (SELECT DISTINCT manifest_id, node_id AS root FROM res WHERE node_id IS NOT NULL AND outcome = 'fixed'),
reach(manifest_id, root, node) AS (
  SELECT e.manifest_id, r.root, e.child FROM roots r JOIN edges e ON e.manifest_id = r.manifest_id AND e.parent = r.root
  UNION
  SELECT x.manifest_id, x.root, e.child FROM reach x JOIN edges e ON e.manifest_id = x.manifest_id AND e.parent = x.node),
radius AS (SELECT manifest_id, root, count(*) AS n FROM reach
           WHERE NOT starts_with(node, 'test.') AND NOT starts_with(node, 'unit_test.') GROUP BY ALL),
f AS (SELECT res.*,
             coalesce(outcome = 'fixed' AND (contains(fix, 'merge') OR contains(fix, 'insert overwrite')
                      OR contains(fix, 'create or replace') OR contains(fix, 'delete where')), false) AS is_idempotent,
             coalesce(outcome = 'fixed' AND (contains(fix, 'update ') OR contains(fix, 'delete ')
                      OR contains(fix, 'truncate') OR contains(fix, 'drop ')), false) AS is_data_fix,
             CAST(CASE WHEN outcome <> 'fixed' THEN 0 WHEN node_id IS NULL THEN 9999 ELSE coalesce(radius.n, 0) END AS BIGINT) AS blast_radius,
             regexp_replace(coalesce(diagnosis, ''), '^\s+|\s+$', '', 'g') AS stripped
      FROM res LEFT JOIN radius ON res.manifest_id = radius.manifest_id AND res.node_id = radius.root),
q AS (SELECT run_id, issue_id, has_runbook, CAST(attempts AS INTEGER) AS attempts, is_idempotent, is_data_fix, blast_radius,
             CASE WHEN outcome = 'gave_up' THEN ['T3', 'gave_up', 'data_engineer']
                  WHEN outcome = 'running' THEN ['T3', 'running', NULL]
                  WHEN is_data_fix OR blast_radius > 3 THEN ['T3', 'awaiting_review', 'data_engineer']
                  WHEN is_idempotent AND has_runbook THEN ['T1', 'auto_merged', NULL]
                  WHEN is_idempotent THEN ['T2', 'awaiting_review', 'on_call']
                  ELSE ['T3', 'awaiting_review', 'data_engineer'] END AS rule,
             outcome = 'gave_up' AS draft, 'ai-fix/' || issue_id AS branch,
             CASE WHEN stripped = '' THEN 'fix pipeline'
                  ELSE substr(regexp_split_to_array(stripped, '\r\n|\r|\n')[1], 1, 50) END AS summary,
             opened_at
      FROM f)
SELECT run_id, rule[1] AS tier, rule[2] AS status, rule[3] AS approver FROM q
