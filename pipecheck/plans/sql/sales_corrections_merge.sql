-- Landed sales after upserting the latest update or insert correction per sale.
WITH src AS (
  SELECT sale_id, amount, user_id FROM (
    SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY corrected_at DESC, correction_id DESC) AS rn
    FROM sale_corrections
    WHERE sale_id IS NOT NULL AND lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) IN ('update', 'insert'))
  WHERE rn = 1)
SELECT r.sale_id, coalesce(s.user_id, r.user_id) AS user_id, coalesce(s.amount, r.amount) AS amount,
       r.currency, r.channel, r.sale_ts, r.loaded_at, r.batch_id, r.source_file, r.note
FROM raw_sales r LEFT JOIN src s ON r.sale_id = s.sale_id
UNION ALL
SELECT s.sale_id, s.user_id, s.amount, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM src s WHERE s.sale_id NOT IN (SELECT sale_id FROM raw_sales)
