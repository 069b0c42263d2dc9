-- Keyless rows, all rows and their share per UTC sales day.
SELECT CAST(timezone('UTC', sale_ts) AS DATE) AS day,
       CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS bad_rows,
       CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE user_id IS NULL) AS DOUBLE) / count(*) AS bad_share,
       count(*) FILTER (WHERE user_id IS NULL) > 0 AS confirmed,
       CAST(count(*) FILTER (WHERE user_id IS NULL) AS DOUBLE) / count(*) > 0.30 AS escalate
FROM raw_sales GROUP BY 1
