-- The latest loaded version of each sale.
SELECT sale_id, user_id, amount, currency, channel, sale_ts, loaded_at, batch_id, source_file, note
FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC, batch_id DESC,
        source_file ASC NULLS LAST, amount ASC NULLS LAST, user_id ASC NULLS LAST, sale_ts ASC NULLS LAST,
        currency ASC NULLS LAST, channel ASC NULLS LAST, note ASC NULLS LAST) AS rn FROM raw_sales)
WHERE rn = 1
