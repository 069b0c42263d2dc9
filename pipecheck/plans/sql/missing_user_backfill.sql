WITH corrected AS (
    SELECT sale_id, user_id FROM sale_corrections
    WHERE user_id IS NOT NULL AND lower(trim(action, E' \t\r\n')) IN ('update', 'insert')
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY corrected_at DESC NULLS LAST, correction_id DESC) = 1
), agreed AS (
    SELECT sale_id, min(user_id) AS user_id FROM raw_sales GROUP BY sale_id HAVING count(DISTINCT user_id) = 1
)
SELECT r.sale_id, coalesce(r.user_id, c.user_id, a.user_id) AS user_id, r.amount, r.currency, r.channel, r.sale_ts,
       r.loaded_at, r.batch_id, r.source_file, r.note
FROM raw_sales r LEFT JOIN corrected c ON r.sale_id = c.sale_id LEFT JOIN agreed a ON r.sale_id = a.sale_id
