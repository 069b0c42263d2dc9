-- Keyless sales rows with the quarantine reason.
SELECT *, 'null_user_id' AS reason FROM raw_sales WHERE user_id IS NULL
