WITH nodes AS (
    SELECT (4 - bit_count(grouping(plant_section, line, machine_id, shift)))::INT AS depth,
        plant_section, line, machine_id, shift,
        count(*) AS n, coalesce(sum(planned_time_min), 0) AS planned,
        coalesce(sum(run_time_min), 0) AS run,
        coalesce(sum(units_produced), 0)::BIGINT AS units, coalesce(sum(defects), 0)::BIGINT AS bad,
        coalesce(run / nullif(planned, 0), 0) AS a, coalesce(units / nullif(0.5 * run, 0), 0) AS p,
        coalesce((units - bad) / nullif(units, 0), 0) AS q, a * p * q AS o
    FROM production_records LEFT JOIN machines USING (machine_id)
    GROUP BY ROLLUP (plant_section, line, machine_id, shift)
)
SELECT depth, plant_section, line, machine_id, shift, n AS record_count, o AS oee
FROM nodes
WHERE n > 0
