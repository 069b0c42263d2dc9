-- Current state of each run: the state after its highest step.
WITH s AS (SELECT DISTINCT * FROM run_steps),
h AS (
  SELECT run_id, step_no, node,
         coalesce(last_value(attempts IGNORE NULLS) OVER w, 0) AS attempts,
         coalesce(last_value(status IGNORE NULLS) OVER w, 'running') AS status,
         coalesce(last_value(tier IGNORE NULLS) OVER w, 'T3') AS tier,
         coalesce(last_value(test_result IGNORE NULLS) OVER w, '') AS test_result,
         coalesce(last_value(semantic_result IGNORE NULLS) OVER w, '') AS semantic_result,
         coalesce(last_value(blast_radius IGNORE NULLS) OVER w, 0) AS blast_radius,
         coalesce(last_value(pr_url IGNORE NULLS) OVER w, '') AS pr_url,
         row_number() OVER (PARTITION BY run_id ORDER BY step_no DESC) AS rn
  FROM s WINDOW w AS (PARTITION BY run_id ORDER BY step_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT run_id, step_no AS last_step, node, attempts, status, tier, test_result, semantic_result, blast_radius, pr_url
FROM h WHERE rn = 1
