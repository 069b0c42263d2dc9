-- Runs whose target environment is production.
SELECT DISTINCT run_id, issue_id, target_env FROM incidents
WHERE lower(regexp_replace(target_env, '^\s+|\s+$', '', 'g')) = 'production'
