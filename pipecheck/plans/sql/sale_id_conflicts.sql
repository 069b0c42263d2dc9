-- Sales with two or more distinct versions.
WITH v AS (
  SELECT sale_id, user_id, amount, currency, channel, sale_ts, loaded_at, batch_id, source_file, note, count(*) AS n
  FROM raw_sales GROUP BY ALL)
SELECT sale_id, CAST(count(*) AS BIGINT) AS n_versions, CAST(sum(n) AS BIGINT) AS n_rows,
       min(CASE WHEN NOT isnan(amount) THEN amount END) AS min_amount,
       max(CASE WHEN NOT isnan(amount) THEN amount END) AS max_amount,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM v GROUP BY sale_id HAVING count(*) >= 2
