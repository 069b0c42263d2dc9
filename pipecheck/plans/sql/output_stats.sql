-- Row count, key null counts and amount total of landed sales.
SELECT CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE sale_id IS NULL) AS BIGINT) AS null_sale_id,
       CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS null_user_id,
       coalesce(sum(amount), 0.0) AS sum_amount
FROM raw_sales
