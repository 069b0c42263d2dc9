-- Load batches drifting over 10% from the previous batch.
WITH b AS (SELECT batch_id, CAST(count(*) AS BIGINT) AS row_count FROM raw_sales GROUP BY batch_id),
l AS (SELECT batch_id, row_count, lag(batch_id) OVER (ORDER BY batch_id) AS previous_batch,
             lag(row_count) OVER (ORDER BY batch_id) AS baseline FROM b)
SELECT batch_id, row_count, previous_batch, baseline, abs(row_count - baseline) / CAST(baseline AS DOUBLE) AS drift
FROM l WHERE baseline IS NOT NULL AND baseline <> 0 AND abs(row_count - baseline) / CAST(baseline AS DOUBLE) > 0.10
