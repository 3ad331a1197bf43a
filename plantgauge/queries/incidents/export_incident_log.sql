SELECT nullif(incident_id, '') AS incident_id, nullif(machine_id, '') AS machine_id, shift_date,
    nullif(shift, '') AS shift, nullif(incident_type, '') AS incident_type, duration_min,
    nullif(severity, '') AS severity, nullif(reported_by, '') AS reported_by, nullif(notes, '') AS notes
FROM incidents
