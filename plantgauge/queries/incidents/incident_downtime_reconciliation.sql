WITH latest AS (
    SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY submitted_at DESC) = 1
),
both_sides AS (
    SELECT * FROM production_records UNION ALL BY NAME SELECT * FROM latest
)
SELECT machine_id, shift_date, shift, count(production_id) AS record_count,
    count(nullif(failure_type, '')) AS failure_count, count(incident_id) AS incident_count,
    round(coalesce(sum(downtime_min), 0), 1) AS booked_min, coalesce(sum(duration_min), 0)::BIGINT AS reported_min,
    round(booked_min - reported_min, 1) AS unexplained_min,
    CASE WHEN record_count = 0 THEN 'no_production' WHEN incident_count = 0 THEN 'unreported'
        WHEN failure_count = 0 THEN 'no_failure' ELSE 'matched' END AS status
FROM both_sides
WHERE machine_id IS NOT NULL AND shift_date IS NOT NULL AND shift IS NOT NULL
GROUP BY machine_id, shift_date, shift
HAVING failure_count + incident_count > 0
