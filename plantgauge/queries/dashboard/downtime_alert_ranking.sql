SELECT machine_id, coalesce(sum(downtime_min) / nullif(sum(planned_time_min), 0), 0) AS downtime_ratio,
    downtime_ratio > 0.15 + 1e-9 AS alert,
    row_number() OVER (ORDER BY round(downtime_ratio, 9) DESC, machine_id NULLS LAST) AS rank_no
FROM production_records
GROUP BY machine_id
