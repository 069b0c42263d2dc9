-- Repaired per-user totals rolled up to segment and country.
WITH t AS (SELECT user_id, sum(amount) AS amount FROM raw_sales WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT coalesce(a.segment, 'unknown') AS segment,
       coalesce(upper(regexp_replace(a.country_code, '^\s+|\s+$', '', 'g')), 'unknown') AS country,
       CAST(count(*) AS BIGINT) AS n_users, sum(t.amount) AS amount
FROM t LEFT JOIN user_accounts a ON t.user_id = a.user_id
WHERE NOT coalesce(a.is_test_account, false)
GROUP BY 1, 2
