-- Runs whose manifest is not the project's latest snapshot at opening time.
WITH i AS (SELECT DISTINCT run_id, manifest_id, opened_at FROM incidents WHERE manifest_id IS NOT NULL),
u AS (SELECT i.run_id, i.manifest_id, i.opened_at, m.project, m.generated_at
      FROM i JOIN manifest_files m ON i.manifest_id = m.manifest_id),
c AS (SELECT u.run_id, arg_max(m.manifest_id, (m.generated_at, m.manifest_id)) AS current_manifest
      FROM u JOIN manifest_files m ON m.project = u.project AND m.generated_at <= u.opened_at GROUP BY u.run_id)
SELECT u.run_id, u.project, u.manifest_id AS used_manifest, c.current_manifest,
       CASE WHEN u.generated_at > u.opened_at THEN 'from_future' ELSE 'newer_exists' END AS reason
FROM u LEFT JOIN c ON u.run_id = c.run_id
WHERE u.generated_at > u.opened_at OR c.current_manifest IS DISTINCT FROM u.manifest_id
