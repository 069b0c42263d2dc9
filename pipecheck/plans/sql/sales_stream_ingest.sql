-- Every distinct landed row once.
SELECT DISTINCT * FROM raw_sales
