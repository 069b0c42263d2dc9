-- Amount per user; keyless rows form their own group.
SELECT user_id, sum(amount) AS amount FROM raw_sales GROUP BY user_id
