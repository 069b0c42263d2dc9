-- Runs grouped by the normalised last non-blank line of their error log.
WITH i AS (SELECT DISTINCT run_id, issue_id, error_log, opened_at FROM incidents),
s AS (SELECT *, list_filter(regexp_split_to_array(error_log, '\r\n|\r|\n'), lambda x: trim(x, E' \t\n\r\x0b\x0c') <> '') AS lines FROM i)
SELECT regexp_replace(lower(CASE WHEN len(lines) > 0 THEN trim(lines[-1], E' \t\n\r\x0b\x0c') ELSE '' END), '[0-9]+', '#', 'g') AS signature,
       CAST(count(*) AS BIGINT) AS n_runs, CAST(count(DISTINCT issue_id) AS BIGINT) AS n_issues,
       min(opened_at) AS first_opened, max(opened_at) AS last_opened
FROM s GROUP BY 1
