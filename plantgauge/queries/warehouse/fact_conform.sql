SELECT production_id, machine_id, shift_date, shift,
    planned_time_min, run_time_min, downtime_min, units_produced, defects, nullif(failure_type, '') AS failure_type,
    air_temp_k, process_temp_k, rotational_speed_rpm AS rotational_speed, torque_nm, tool_wear_min
FROM production_records
