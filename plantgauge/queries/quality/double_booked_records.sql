SELECT production_id, min(production_id) OVER copies AS original_id, count(*) OVER copies AS n_copies
FROM production_records
WINDOW copies AS (
    PARTITION BY machine_id, shift_date, shift, planned_time_min, run_time_min, downtime_min, units_produced, defects,
        failure_type, air_temp_k, process_temp_k, rotational_speed_rpm, torque_nm, tool_wear_min
)
QUALIFY production_id <> original_id
