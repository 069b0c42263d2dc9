-- All rows of landed sales.
SELECT CAST(count(*) AS BIGINT) AS row_count FROM raw_sales
