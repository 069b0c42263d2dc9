-- Per-user sales totals without keyless rows.
SELECT user_id, sum(amount) AS amount FROM raw_sales WHERE user_id IS NOT NULL GROUP BY user_id
