-- Per UTC day and user totals after backfilling late days (all rows of every day).
SELECT CAST(timezone('UTC', sale_ts) AS DATE) AS day, user_id, sum(amount) AS amount, CAST(count(*) AS BIGINT) AS n_rows
FROM raw_sales WHERE user_id IS NOT NULL GROUP BY 1, 2
