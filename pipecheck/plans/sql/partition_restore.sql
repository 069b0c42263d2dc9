-- Days 2026-11-01..07 from the on-time-only build; other days from the full build.
WITH r AS (SELECT *, CAST(timezone('UTC', sale_ts) AS DATE) AS day,
                  timezone('UTC', loaded_at) > CAST(CAST(timezone('UTC', sale_ts) AS DATE) AS TIMESTAMP) + INTERVAL 48 HOUR AS late
           FROM raw_sales WHERE user_id IS NOT NULL)
SELECT day, user_id, sum(amount) AS amount, CAST(count(*) AS BIGINT) AS n_rows FROM r
WHERE day NOT BETWEEN DATE '2026-11-01' AND DATE '2026-11-07' GROUP BY 1, 2
UNION ALL
SELECT day, user_id, sum(amount) AS amount, CAST(count(*) AS BIGINT) AS n_rows FROM r
WHERE day BETWEEN DATE '2026-11-01' AND DATE '2026-11-07' AND NOT late GROUP BY 1, 2
