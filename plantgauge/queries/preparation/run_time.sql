SELECT production_id, 480::DOUBLE AS planned_time_min, downtime_min, round(480 - downtime_min, 1) AS run_time_min
FROM production_records
