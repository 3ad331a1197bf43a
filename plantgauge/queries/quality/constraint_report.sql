WITH cells AS (
    SELECT 'production_records' AS table_name, column_name, cell, column_name = 'production_id' AS is_key
    FROM (SELECT COLUMNS(*)::VARCHAR FROM production_records)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        production_id, machine_id, shift_date, shift, planned_time_min, run_time_min, downtime_min,
        units_produced, defects
    ))
    UNION ALL
    SELECT 'machines', column_name, cell, column_name = 'machine_id'
    FROM machines
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (machine_id, machine_type, line, plant_section))
    UNION ALL SELECT 'sensor_readings', 'udi', udi::VARCHAR, true FROM sensor_readings
    UNION ALL SELECT 'incidents', 'incident_id', incident_id, true FROM incidents
)
SELECT table_name, column_name, 'not_null' AS rule, count(*) - count(cell) AS violations FROM cells GROUP BY 1, 2
UNION ALL
SELECT table_name, column_name, 'unique', count(cell) - count(DISTINCT cell) FROM cells WHERE is_key GROUP BY 1, 2
