WITH unclipped AS (
    SELECT *, run_time_min / planned_time_min AS a, units_produced / (0.5 * run_time_min) AS p,
        (units_produced - defects) / if(units_produced = 0, 1, units_produced) AS q, a * p * q AS o
    FROM production_records
),
cleaned AS (
    SELECT * EXCLUDE (a, p, q, o),
        CASE WHEN NOT isnan(a) THEN least(greatest(a, 0), 1) END AS availability,
        CASE WHEN NOT isnan(p) THEN least(greatest(p, 0), 1) END AS performance,
        CASE WHEN NOT isnan(q) THEN least(greatest(q, 0), 1) END AS quality,
        CASE WHEN NOT isnan(o) THEN least(greatest(o, 0), 1) END AS oee
    FROM unclipped
)
SELECT * EXCLUDE (received_at)
    REPLACE (nullif(machine_id, '') AS machine_id, nullif(shift, '') AS shift, nullif(failure_type, '') AS failure_type)
FROM cleaned
