SELECT plant_section, line,
    count(nullif(failure_type, '')) AS failure_count
FROM production_records LEFT JOIN machines USING (machine_id)
GROUP BY ALL
