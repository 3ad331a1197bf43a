SELECT machine_id, date_trunc('week', shift_date)::DATE AS week_start, count(*) AS record_count,
    sum(downtime_min) AS total_downtime_min, total_downtime_min / nullif(sum(planned_time_min), 0) AS downtime_ratio
FROM production_records
WHERE machine_id IS NOT NULL AND received_at < week_start + INTERVAL 14 DAY
GROUP BY machine_id, week_start
HAVING downtime_ratio > 0.15 + 1e-9
