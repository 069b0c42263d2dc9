-- Each batch's row count against the previous existing batch.
WITH b AS (SELECT batch_id, CAST(count(*) AS BIGINT) AS row_count FROM raw_sales GROUP BY batch_id),
l AS (SELECT batch_id, row_count, lag(batch_id) OVER (ORDER BY batch_id) AS previous_batch,
             lag(row_count) OVER (ORDER BY batch_id) AS baseline FROM b)
SELECT batch_id, row_count, previous_batch, baseline,
       CASE WHEN baseline IS NULL OR baseline = 0 THEN true
            ELSE abs(row_count - baseline) / CAST(baseline AS DOUBLE) <= 0.10 END AS drift_ok
FROM l
