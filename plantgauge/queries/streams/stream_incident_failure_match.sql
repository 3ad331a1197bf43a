WITH serious AS (
    SELECT DISTINCT incident_id, submitted_at, machine_id, shift_date, shift
    FROM incidents
    WHERE lower(trim(severity, ' ')) IN ('high', 'critical')
)
SELECT serious.*, count(production_id) AS failure_count, min(production_id) AS first_production_id
FROM serious
LEFT JOIN (SELECT * FROM production_records WHERE failure_type <> '') USING (machine_id, shift_date, shift)
GROUP BY ALL
