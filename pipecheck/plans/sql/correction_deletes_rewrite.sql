-- Landed sales without the sales named by a delete correction.
SELECT * FROM raw_sales WHERE sale_id NOT IN (
  SELECT sale_id FROM sale_corrections
  WHERE sale_id IS NOT NULL AND lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) = 'delete')
