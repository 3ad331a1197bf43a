SELECT nullif(machine_id, '') AS machine_id, nullif(machine_type, '') AS machine_type, nullif(line, '') AS line,
    nullif(plant_section, '') AS plant_section
FROM machines
