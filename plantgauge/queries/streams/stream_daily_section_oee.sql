WITH days AS (
    SELECT plant_section, shift_date,
        count(*) AS n, sum(planned_time_min) AS planned, sum(run_time_min) AS run,
        sum(units_produced)::BIGINT AS units, sum(defects)::BIGINT AS bad,
        run / nullif(planned, 0) AS a, units / nullif(0.5 * run, 0) AS p,
        (units - bad) / nullif(units, 0) AS q, a * p * q AS o
    FROM production_records LEFT JOIN machines USING (machine_id)
    WHERE shift_date IS NOT NULL
    GROUP BY plant_section, shift_date
)
SELECT plant_section, shift_date, n AS record_count, a AS availability, p AS performance, q AS quality, o AS oee
FROM days
