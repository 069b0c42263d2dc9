-- Statistics per load batch.
SELECT batch_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS null_user_rows,
       CAST(coalesce(sum(CASE WHEN NOT isnan(amount) THEN CAST(amount AS DECIMAL(18,2)) END), 0) AS DECIMAL(38,2)) AS amount_sum,
       CAST(count(*) FILTER (WHERE isnan(amount)) AS BIGINT) AS nan_rows,
       CAST(count(DISTINCT source_file) AS BIGINT) AS files
FROM raw_sales GROUP BY batch_id
