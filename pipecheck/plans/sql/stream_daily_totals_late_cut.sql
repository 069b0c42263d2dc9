-- On-time totals and late rows per UTC sales day (cut 48 hours after the day starts).
WITH r AS (SELECT CAST(timezone('UTC', sale_ts) AS DATE) AS day, amount,
                  timezone('UTC', loaded_at) > CAST(CAST(timezone('UTC', sale_ts) AS DATE) AS TIMESTAMP) + INTERVAL 48 HOUR AS late
           FROM raw_sales)
SELECT day, CAST(count(*) FILTER (WHERE NOT late) AS BIGINT) AS rows,
       CAST(coalesce(sum(CASE WHEN NOT late AND NOT isnan(amount) THEN CAST(amount AS DECIMAL(18,2)) END), 0) AS DECIMAL(38,2)) AS amount,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_rows
FROM r GROUP BY day
