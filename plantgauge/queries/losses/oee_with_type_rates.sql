WITH lines AS (
    SELECT plant_section, line, sum(run_time_min * coalesce(units_per_min, 0.5)) AS ideal_units,
        sum(planned_time_min) AS planned, sum(run_time_min) AS run,
        sum(units_produced)::BIGINT AS units, sum(defects)::BIGINT AS bad,
        run / nullif(planned, 0) AS a, units / nullif(0.5 * run, 0) AS p,
        (units - bad) / nullif(units, 0) AS q, a * p * q AS o
    FROM production_records JOIN machines USING (machine_id) LEFT JOIN ideal_rates USING (machine_type)
    GROUP BY plant_section, line
)
SELECT plant_section, line, ideal_units, p AS performance_flat, units / nullif(ideal_units, 0) AS performance_typed,
    o AS oee_flat, a * performance_typed * q AS oee_typed
FROM lines
