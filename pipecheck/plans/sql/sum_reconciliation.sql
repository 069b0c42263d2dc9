-- Source total less keyless rows against the daily table, as decimal(18,2) per UTC day.
WITH s AS (
  SELECT CAST(timezone('UTC', sale_ts) AS DATE) AS day,
         coalesce(sum(CASE WHEN NOT isnan(amount) THEN CAST(amount AS DECIMAL(18,2)) END), 0) AS src,
         coalesce(sum(CASE WHEN NOT isnan(amount) AND user_id IS NULL THEN CAST(amount AS DECIMAL(18,2)) END), 0) AS nul,
         count(*) FILTER (WHERE isnan(amount)) AS nan_rows
  FROM raw_sales GROUP BY 1),
t AS (SELECT CAST(timezone('UTC', sale_ts) AS DATE) AS day, user_id, sum(amount) AS amount
      FROM raw_sales WHERE user_id IS NOT NULL GROUP BY 1, 2),
o AS (SELECT day, coalesce(sum(CASE WHEN NOT isnan(amount) THEN CAST(amount AS DECIMAL(18,2)) END), 0) AS out FROM t GROUP BY 1)
SELECT coalesce(s.day, o.day) AS day,
       CAST(coalesce(s.src, 0) AS DECIMAL(38,2)) AS source_sum,
       CAST(coalesce(s.nul, 0) AS DECIMAL(38,2)) AS null_key_sum,
       CAST(coalesce(o.out, 0) AS DECIMAL(38,2)) AS output_sum,
       CAST(coalesce(s.src, 0) - coalesce(s.nul, 0) - coalesce(o.out, 0) AS DECIMAL(38,2)) AS diff,
       CAST(coalesce(s.nan_rows, 0) AS BIGINT) AS nan_rows,
       coalesce(s.src, 0) - coalesce(s.nul, 0) - coalesce(o.out, 0) = 0 AND coalesce(s.nan_rows, 0) = 0 AS ok
FROM s FULL JOIN o ON s.day = o.day
