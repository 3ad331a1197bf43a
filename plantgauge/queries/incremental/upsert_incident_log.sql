SELECT * EXCLUDE (submitted_at), min(submitted_at) OVER (PARTITION BY incident_id) AS first_submitted_at,
    submitted_at AS last_submitted_at
FROM incidents
QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY submitted_at DESC) = 1
