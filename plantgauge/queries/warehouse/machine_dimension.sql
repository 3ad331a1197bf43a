SELECT machine_id, machine_type, line, plant_section
FROM machines
