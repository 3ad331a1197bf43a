SELECT production_id, shift_date, machine_id,
    row_number() OVER (ORDER BY shift_date NULLS LAST, machine_id NULLS LAST, production_id) AS fact_no,
    printf('PRD-%04d', fact_no) AS fact_label
FROM production_records
