-- Substring flags of every proposed fix.
SELECT DISTINCT run_id, attempt_no,
       coalesce(contains(lower(proposed_fix), 'merge') OR contains(lower(proposed_fix), 'insert overwrite')
                OR contains(lower(proposed_fix), 'create or replace') OR contains(lower(proposed_fix), 'delete where'), false) AS is_idempotent,
       coalesce(contains(lower(proposed_fix), 'update ') OR contains(lower(proposed_fix), 'delete ')
                OR contains(lower(proposed_fix), 'truncate') OR contains(lower(proposed_fix), 'drop '), false) AS is_data_fix
FROM fix_attempts
