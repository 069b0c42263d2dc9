-- Custom checks over each UTC day's statistics: rows, keyless share, sale ids, amount total.
WITH s AS (
  SELECT CAST(timezone('UTC', sale_ts) AS DATE) AS day, CAST(count(*) AS BIGINT) AS row_count,
         CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS null_user_id,
         CAST(count(*) FILTER (WHERE sale_id IS NULL) AS BIGINT) AS null_sale_id,
         coalesce(sum(amount), 0.0) AS sum_amount
  FROM raw_sales GROUP BY 1),
c AS (SELECT *, row_count > 0 AS c1, null_user_id <= row_count * 0.05 AS c2, null_sale_id = 0 AS c3,
             NOT isnan(sum_amount) AS c4 FROM s)
SELECT day, row_count, null_user_id, null_sale_id, sum_amount, 4 AS n_checks,
       CAST((NOT c1)::INT + (NOT c2)::INT + (NOT c3)::INT + (NOT c4)::INT AS INTEGER) AS n_failed,
       concat_ws('; ', CASE WHEN NOT c1 THEN 'has_rows' END, CASE WHEN NOT c2 THEN 'null_user_share_at_most_5pct' END,
                 CASE WHEN NOT c3 THEN 'no_null_sale_id' END, CASE WHEN NOT c4 THEN 'amount_total_is_number' END) AS failed_checks,
       CASE WHEN c1 AND c2 AND c3 AND c4 THEN 'PASS' ELSE 'FAIL' END AS verdict,
       c1 AND c2 AND c3 AND c4 AS ok
FROM c
