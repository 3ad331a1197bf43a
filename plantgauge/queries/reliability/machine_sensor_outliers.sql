WITH cells AS (
    SELECT production_id, machine_id, column_name, value::DOUBLE AS value
    FROM production_records
    UNPIVOT (value FOR column_name IN (air_temp_k, process_temp_k, rotational_speed_rpm, torque_nm, tool_wear_min))
    WHERE NOT isnan(value)
),
fences AS (
    SELECT machine_id, column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM cells
    GROUP BY machine_id, column_name
)
SELECT production_id, column_name, machine_id, value AS sensor_value, lower_fence, upper_fence
FROM cells JOIN fences USING (machine_id, column_name)
WHERE value < lower_fence - 1e-9 OR value > upper_fence + 1e-9
