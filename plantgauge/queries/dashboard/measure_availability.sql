SELECT plant_section, shift,
    coalesce(sum(run_time_min) / nullif(sum(planned_time_min), 0), 0) AS availability
FROM production_records LEFT JOIN machines USING (machine_id)
GROUP BY ALL
