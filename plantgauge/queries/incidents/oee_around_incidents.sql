WITH latest AS (
    SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY submitted_at DESC) = 1
),
sides AS (
    SELECT incident_id, r.shift_date > latest.shift_date AS is_after,
        count(*) AS n, sum(planned_time_min) AS planned, sum(run_time_min) AS run,
        sum(units_produced)::BIGINT AS units, sum(defects)::BIGINT AS bad,
        run / nullif(planned, 0) AS a, units / nullif(0.5 * run, 0) AS p,
        (units - bad) / nullif(units, 0) AS q, a * p * q AS o
    FROM latest
    JOIN production_records r
        ON r.machine_id = latest.machine_id AND abs(r.shift_date - latest.shift_date) BETWEEN 1 AND 7
    GROUP BY 1, 2
)
SELECT incident_id, machine_id, shift_date, severity,
    coalesce(max(n) FILTER (NOT is_after), 0) AS records_before, coalesce(max(n) FILTER (is_after), 0) AS records_after,
    max(o) FILTER (NOT is_after) AS oee_before, max(o) FILTER (is_after) AS oee_after
FROM latest LEFT JOIN sides USING (incident_id)
WHERE machine_id IS NOT NULL AND shift_date IS NOT NULL
GROUP BY incident_id, machine_id, shift_date, severity
