SELECT 'null_machine_id' AS check_name, count(*) AS violations FROM production_records WHERE machine_id IS NULL
UNION ALL SELECT 'negative_downtime', count(*) FROM production_records WHERE downtime_min < 0
