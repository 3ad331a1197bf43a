SELECT * EXCLUDE (received_at),
    row_number() OVER (ORDER BY shift_date NULLS LAST, machine_id NULLS LAST, production_id) AS position
FROM production_records
