WITH latest AS (
    SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY submitted_at DESC) = 1
)
SELECT severity, count(*) AS incident_count, (SELECT count(*) FROM latest) AS n_incidents,
    (SELECT count(DISTINCT incident_type) FROM latest) AS n_types,
    row_number() OVER (ORDER BY incident_count DESC, severity)::INT AS rank_no
FROM latest
WHERE severity IS NOT NULL
GROUP BY severity
