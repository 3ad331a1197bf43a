WITH latest AS (
    SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY submitted_at DESC) = 1
)
SELECT production_id, r.machine_id, r.shift_date, failure_type, incident_id, incident_type,
    (r.shift_date - latest.shift_date)::INT AS days_since
FROM (SELECT * FROM production_records WHERE failure_type <> '' AND machine_id IS NOT NULL AND shift_date IS NOT NULL) r
LEFT JOIN latest ON latest.machine_id = r.machine_id AND latest.shift_date < r.shift_date
QUALIFY row_number() OVER (PARTITION BY production_id ORDER BY latest.shift_date DESC, incident_id DESC) = 1
