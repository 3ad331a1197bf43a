WITH stops AS (
    SELECT machine_id, shift_date, shift, sum(duration_min) AS stopped
    FROM planned_stops
    WHERE duration_min > 0
    GROUP BY ALL
),
shifts AS (
    SELECT machine_id, shift_date, shift, coalesce(sum(planned_time_min), 0) AS planned,
        coalesce(sum(run_time_min), 0) AS run, coalesce(sum(downtime_min), 0) AS down
    FROM production_records
    WHERE machine_id IS NOT NULL AND shift_date IS NOT NULL AND shift IS NOT NULL
    GROUP BY ALL
)
SELECT machine_id, sum(planned) AS planned_min, sum(run) AS run_min,
    sum(greatest(0, least(down, coalesce(stopped, 0)))) AS excused_min,
    CASE WHEN planned_min >= 1e-9 THEN run_min / planned_min END AS gross_availability,
    CASE WHEN planned_min - excused_min >= 1e-9 THEN run_min / (planned_min - excused_min) END AS net_availability
FROM shifts LEFT JOIN stops USING (machine_id, shift_date, shift)
GROUP BY machine_id
