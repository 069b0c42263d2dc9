-- Keyless share per UTC day and trimmed, lower-cased channel.
SELECT CAST(timezone('UTC', sale_ts) AS DATE) AS day,
       coalesce(lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')), 'unknown') AS channel,
       CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE user_id IS NULL) AS DOUBLE) / count(*) AS null_share
FROM raw_sales GROUP BY 1, 2
