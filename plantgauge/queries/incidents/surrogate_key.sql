WITH latest AS (
    SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY submitted_at DESC) = 1
)
SELECT incident_id, shift_date, row_number() OVER (ORDER BY shift_date NULLS LAST, incident_id) AS incident_no,
    printf('INC-%04d', incident_no) AS incident_label
FROM latest
