-- Landed sales rows that have a user.
SELECT * FROM raw_sales WHERE user_id IS NOT NULL
