-- Time from opening to the final agent step per run.
WITH i AS (SELECT DISTINCT run_id, opened_at FROM incidents),
s AS (SELECT DISTINCT run_id, step_no, node, recorded_at FROM run_steps),
l AS (SELECT run_id, arg_max(node, step_no) AS final_node, arg_max(recorded_at, step_no) AS final_at,
             count(*) AS n_steps FROM s GROUP BY run_id)
SELECT i.run_id, final_node, final_node IN ('submit_pr', 'escalate') AS resolved, final_at,
       (epoch_us(final_at) - epoch_us(opened_at)) / 3600000000.0 AS hours, CAST(n_steps AS BIGINT) AS n_steps
FROM i JOIN l ON i.run_id = l.run_id
