WITH winners AS (
    SELECT * FROM production_corrections
    WHERE change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY production_id ORDER BY issued_at DESC, correction_id DESC) = 1
)
SELECT * EXCLUDE (received_at), 'original' AS origin
FROM production_records ANTI JOIN winners USING (production_id)
UNION ALL BY NAME
SELECT * EXCLUDE (correction_id, change_kind, issued_at),
    if(production_id IN (SELECT production_id FROM production_records), 'updated', 'inserted') AS origin
FROM winners
WHERE change_kind = 'upsert'
