SELECT machine_id, production_id AS last_production_id, shift_date AS last_date, shift AS last_shift, tool_wear_min,
    count(*) OVER machine AS record_count, count(nullif(failure_type, '')) OVER machine AS failure_count,
    max(CASE WHEN failure_type <> '' THEN shift_date END) OVER machine AS last_failure_date
FROM production_records
WHERE machine_id IS NOT NULL AND shift_date IS NOT NULL AND shift IN ('Day', 'Night')
WINDOW machine AS (PARTITION BY machine_id)
QUALIFY row_number() OVER (machine ORDER BY shift_date DESC, shift = 'Night' DESC, production_id DESC) = 1
