-- The landed sales table as stored.
SELECT * FROM raw_sales
