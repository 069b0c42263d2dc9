-- Agent state after every step from partial step updates.
WITH s AS (SELECT DISTINCT * FROM run_steps)
SELECT run_id, step_no, node, recorded_at,
       coalesce(lead(node) OVER (PARTITION BY run_id ORDER BY step_no), 'END') AS next_node,
       coalesce(last_value(attempts IGNORE NULLS) OVER w, 0) AS attempts,
       coalesce(last_value(status IGNORE NULLS) OVER w, 'running') AS status,
       coalesce(last_value(tier IGNORE NULLS) OVER w, 'T3') AS tier,
       coalesce(last_value(test_result IGNORE NULLS) OVER w, '') AS test_result,
       coalesce(last_value(semantic_result IGNORE NULLS) OVER w, '') AS semantic_result,
       coalesce(last_value(blast_radius IGNORE NULLS) OVER w, 0) AS blast_radius,
       coalesce(last_value(pr_url IGNORE NULLS) OVER w, '') AS pr_url
FROM s WINDOW w AS (PARTITION BY run_id ORDER BY step_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
