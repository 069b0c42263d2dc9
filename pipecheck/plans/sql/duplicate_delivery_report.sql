-- Per load batch: exact extra copies and sales re-sent with other values.
WITH v AS (
  SELECT sale_id, user_id, amount, currency, channel, sale_ts, loaded_at, batch_id, source_file, note, count(*) AS n
  FROM raw_sales GROUP BY ALL),
s AS (SELECT sale_id, count(*) AS nv FROM v GROUP BY sale_id)
SELECT batch_id, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n) - count(*) AS BIGINT) AS extra_copies,
       CAST(count(DISTINCT v.sale_id) AS BIGINT) AS distinct_sales,
       CAST(count(DISTINCT CASE WHEN s.nv >= 2 THEN v.sale_id END) AS BIGINT) AS resent_sales
FROM v LEFT JOIN s ON v.sale_id IS NOT DISTINCT FROM s.sale_id GROUP BY batch_id
