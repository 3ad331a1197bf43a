SELECT production_id, downtime_min / nullif(planned_time_min, 0) AS downtime_pct
FROM production_records
