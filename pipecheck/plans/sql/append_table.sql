-- Landed sales appended twice.
SELECT * FROM raw_sales UNION ALL SELECT * FROM raw_sales
