SELECT 'production_records' AS table_name, count(*) AS n_rows FROM production_records
UNION ALL SELECT 'production_corrections', count(*) FROM production_corrections
UNION ALL SELECT 'production_csv_lines', count(*) FROM production_csv_lines
UNION ALL SELECT 'sensor_readings', count(*) FROM sensor_readings
UNION ALL SELECT 'incidents', count(*) FROM incidents
UNION ALL SELECT 'planned_stops', count(*) FROM planned_stops
UNION ALL SELECT 'machines', count(*) FROM machines
UNION ALL SELECT 'ideal_rates', count(*) FROM ideal_rates
