WITH per_machine AS (
    SELECT machine_id, coalesce(sum(planned_time_min), 0) AS planned,
        coalesce(sum(run_time_min), 0) AS run,
        coalesce(sum(units_produced), 0)::BIGINT AS units, coalesce(sum(defects), 0)::BIGINT AS bad,
        coalesce(run / nullif(planned, 0), 0) AS a, coalesce(units / nullif(0.5 * run, 0), 0) AS p,
        coalesce((units - bad) / nullif(units, 0), 0) AS q, a * p * q AS o
    FROM production_records
    GROUP BY machine_id
)
SELECT machine_id, o AS oee, 0.85::DOUBLE AS target,
    CASE WHEN o > 0.85 + 1e-9 THEN 'green' WHEN o > 0.65 + 1e-9 THEN 'yellow' ELSE 'red' END AS band
FROM per_machine
