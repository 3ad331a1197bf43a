SELECT machine_id, plant_section, shift, coalesce(nullif(failure_type, ''), 'No Failure') AS failure_type,
    count(*) AS record_count, sum(downtime_min) AS total_downtime, sum(defects)::BIGINT AS total_defects
FROM production_records JOIN machines USING (machine_id)
GROUP BY 1, 2, 3, nullif(production_records.failure_type, '')
