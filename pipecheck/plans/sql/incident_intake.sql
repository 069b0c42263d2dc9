-- Initial run state with defaults and the runbook attached.
WITH i AS (SELECT DISTINCT * FROM incidents),
b AS (SELECT regexp_extract(path, '^runbooks/([^/]+)\.md$', 1) AS issue_id, content FROM runbook_files
      WHERE regexp_matches(path, '^runbooks/([^/]+)\.md$'))
SELECT i.run_id, i.issue_id, coalesce(i.runbook, b.content, '') AS runbook,
       length(coalesce(i.runbook, b.content, '')) > 0 AS has_runbook,
       0 AS attempts, 'T3' AS tier, 'running' AS status, false AS is_idempotent, false AS is_data_fix,
       CAST(0 AS BIGINT) AS blast_radius, coalesce(i.trace_url, '') AS trace_url, coalesce(i.diagnosis, '') AS diagnosis
FROM i LEFT JOIN b ON i.issue_id = b.issue_id
