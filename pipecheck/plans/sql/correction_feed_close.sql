WITH feed AS (
    SELECT DISTINCT *, coalesce(lower(trim(action, E' \t\r\n')), '') AS act FROM sale_corrections
), ranked AS (
    SELECT *, act IN ('update', 'insert', 'delete') AS valid,
           row_number() OVER (PARTITION BY sale_id, act IN ('update', 'insert', 'delete')
                              ORDER BY corrected_at DESC NULLS LAST, correction_id DESC) AS place,
           sale_id IN (SELECT sale_id FROM raw_sales WHERE sale_id IS NOT NULL) AS known
    FROM feed
)
SELECT correction_id, sale_id, action, amount, user_id, corrected_at, reason,
       CASE WHEN NOT valid THEN 'bad_action' WHEN sale_id IS NULL THEN 'no_key' WHEN place > 1 THEN 'superseded'
            WHEN act = 'delete' THEN CASE WHEN known THEN 'deleted' ELSE 'not_found' END
            WHEN known THEN 'updated' ELSE 'inserted' END AS outcome
FROM ranked
