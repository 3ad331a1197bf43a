WITH mended AS (
    SELECT * REPLACE (
            CASE WHEN machine_id IN (SELECT machine_id FROM machines) THEN machine_id
                ELSE translate(nullif(trim(machine_id, ' '), ''), small, upper(small)) END AS machine_id,
            CASE translate(trim(shift, ' '), small, upper(small)) WHEN 'DAY' THEN 'Day' WHEN 'NIGHT' THEN 'Night'
                ELSE nullif(trim(shift, ' '), '') END AS shift,
            translate(nullif(trim(failure_type, ' '), ''), small, upper(small)) AS failure_type
        ),
        [production_records.machine_id, production_records.shift, production_records.failure_type] AS booked
    FROM production_records, (SELECT 'abcdefghijklmnopqrstuvwxyz' AS small)
)
SELECT production_id, machine_id, shift, failure_type,
    booked IS DISTINCT FROM [machine_id, shift, failure_type] AS repaired,
    CASE
        WHEN machine_id IS NULL OR shift_date IS NULL OR shift IS NULL OR planned_time_min IS NULL
            OR run_time_min IS NULL OR downtime_min IS NULL OR units_produced IS NULL OR defects IS NULL
            THEN 'missing_value'
        WHEN machine_id NOT IN (SELECT machine_id FROM machines) THEN 'unknown_machine'
        WHEN year(shift_date) <> 2023 THEN 'unknown_date'
        WHEN shift NOT IN ('Day', 'Night') OR failure_type NOT IN ('TWF', 'HDF', 'PWF', 'OSF', 'RNF')
            THEN 'unknown_code'
        WHEN downtime_min < 0 THEN 'negative_downtime'
        WHEN production_id > min(production_id) OVER (
            PARTITION BY machine_id, shift_date, shift, planned_time_min, run_time_min, downtime_min, units_produced,
                defects, failure_type, air_temp_k, process_temp_k, rotational_speed_rpm, torque_nm, tool_wear_min
        ) THEN 'double_booked'
        ELSE 'loaded'
    END AS outcome
FROM mended
