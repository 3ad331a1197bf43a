SELECT CASE WHEN year(shift_date) = 2023 THEN dayname(shift_date) END AS day_of_week, shift,
    coalesce(sum(downtime_min) / nullif(sum(planned_time_min), 0), 0) AS downtime_ratio
FROM production_records
GROUP BY ALL
