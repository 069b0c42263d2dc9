-- Standard checks per UTC day; the previous calendar day's count is the baseline.
WITH d AS (SELECT CAST(timezone('UTC', sale_ts) AS DATE) AS day, count(*) AS n,
                  count(*) FILTER (WHERE user_id IS NULL) AS nk FROM raw_sales GROUP BY 1),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
f AS (SELECT days.day, CAST(coalesce(d.n, 0) AS BIGINT) AS row_count, CAST(coalesce(d.nk, 0) AS BIGINT) AS null_keys
      FROM days LEFT JOIN d ON days.day = d.day),
b AS (SELECT *, lag(row_count) OVER (ORDER BY day) AS baseline FROM f),
c AS (SELECT *, row_count > 0 AS c1, null_keys = 0 AS c2,
             CASE WHEN baseline IS NULL OR baseline = 0 THEN true
                  ELSE abs(row_count - baseline) / CAST(baseline AS DOUBLE) <= 0.10 END AS c3 FROM b)
SELECT day, row_count, null_keys, baseline,
       CASE WHEN c1 AND c2 AND c3 THEN 'PASS' ELSE 'FAIL' END AS verdict,
       concat_ws('; ', CASE WHEN NOT c1 THEN 'non_empty' END, CASE WHEN NOT c2 THEN 'no_null_keys' END,
                 CASE WHEN NOT c3 THEN 'row_drift' END) AS failed_checks
FROM c
