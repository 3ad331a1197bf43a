SELECT DISTINCT udi, product_id, product_type, if(isnan(air_temp_k), NULL, air_temp_k) AS air_temp_k,
    if(isnan(process_temp_k), NULL, process_temp_k) AS process_temp_k, rotational_speed_rpm,
    if(isnan(torque_nm), NULL, torque_nm) AS torque_nm, tool_wear_min, machine_failure,
    CASE WHEN twf = 1 THEN 'TWF' WHEN hdf = 1 THEN 'HDF' WHEN pwf = 1 THEN 'PWF'
        WHEN osf = 1 THEN 'OSF' WHEN rnf = 1 THEN 'RNF' END AS failure_type
FROM sensor_readings
