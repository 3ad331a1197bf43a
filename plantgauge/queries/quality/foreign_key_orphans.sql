SELECT production_id, 'machine_id' AS column_name, machine_id AS orphan_value
FROM production_records
WHERE machine_id IS NOT NULL AND machine_id NOT IN (SELECT machine_id FROM machines)
UNION ALL
SELECT production_id, 'shift_date', strftime(shift_date, '%Y-%m-%d')
FROM production_records
WHERE year(shift_date) <> 2023
