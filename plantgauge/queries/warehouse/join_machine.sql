SELECT machine_id, production_id, shift_date, machine_type, line, plant_section
FROM production_records JOIN machines USING (machine_id)
