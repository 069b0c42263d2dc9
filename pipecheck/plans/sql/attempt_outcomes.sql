-- Outcome of every attempt and the error carried forward.
WITH a AS (SELECT DISTINCT run_id, attempt_no, test_result, semantic_result FROM fix_attempts),
f AS (SELECT *, coalesce(starts_with(test_result, 'PASS'), false) AS ran,
             coalesce(starts_with(semantic_result, 'PASS'), false) AS validated FROM a)
SELECT run_id, attempt_no, ran, validated,
       CASE WHEN ran AND validated THEN 'fixed' WHEN attempt_no >= 3 THEN 'give_up' ELSE 'retry' END AS outcome,
       CASE WHEN NOT ran THEN coalesce(test_result, '') WHEN NOT validated THEN coalesce(semantic_result, '') END AS carried_error
FROM f
