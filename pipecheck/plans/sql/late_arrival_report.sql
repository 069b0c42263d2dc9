-- Late rows (loaded over 48 hours after their UTC day began) per sales day.
WITH r AS (
  SELECT CAST(timezone('UTC', sale_ts) AS DATE) AS day, sale_ts, loaded_at,
         timezone('UTC', loaded_at) > CAST(CAST(timezone('UTC', sale_ts) AS DATE) AS TIMESTAMP) + INTERVAL 48 HOUR AS late
  FROM raw_sales)
SELECT day, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_rows,
       CAST(count(DISTINCT CASE WHEN late THEN CAST(timezone('UTC', loaded_at) AS DATE) END) AS BIGINT) AS late_days,
       max(epoch_us(loaded_at) - epoch_us(sale_ts)) / 3600000000.0 AS max_lag_hours
FROM r GROUP BY day
