-- Correction feed per UTC day and normalised action.
WITH c AS (
  SELECT *, CASE WHEN lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) IN ('update', 'insert', 'delete')
                 THEN lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) ELSE 'other' END AS act
  FROM sale_corrections),
k AS (SELECT sale_id, count(*) AS per_key FROM sale_corrections WHERE sale_id IS NOT NULL GROUP BY sale_id),
known AS (SELECT DISTINCT sale_id FROM raw_sales)
SELECT CAST(timezone('UTC', c.corrected_at) AS DATE) AS day, c.act AS action,
       CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE c.sale_id IS NULL) AS BIGINT) AS null_key,
       CAST(count(*) FILTER (WHERE c.sale_id IS NOT NULL AND c.sale_id NOT IN (SELECT sale_id FROM known WHERE sale_id IS NOT NULL)) AS BIGINT) AS unknown_sale,
       CAST(count(*) FILTER (WHERE k.per_key > 1) AS BIGINT) AS repeated_key
FROM c LEFT JOIN k ON c.sale_id = k.sale_id GROUP BY 1, 2
