-- Sales user keys missing from the user dimension.
SELECT user_id, CAST(count(*) AS BIGINT) AS n_rows, min(sale_ts) AS first_sale_ts, max(sale_ts) AS last_sale_ts
FROM raw_sales WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM user_accounts WHERE user_id IS NOT NULL)
GROUP BY user_id
