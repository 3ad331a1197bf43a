SELECT nullif(failure_type, '') AS failure_type,
    coalesce(sum(downtime_min), 0) AS total_downtime_min
FROM production_records
GROUP BY ALL
