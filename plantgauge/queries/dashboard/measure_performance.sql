SELECT machine_type,
    coalesce(sum(units_produced) / nullif(0.5 * sum(run_time_min), 0), 0) AS performance
FROM production_records LEFT JOIN machines USING (machine_id)
GROUP BY ALL
