WITH months AS (
    SELECT machine_id, machine_type, plant_section, date_trunc('month', shift_date) AS first_day,
        count(*) AS n, sum(planned_time_min) AS planned, sum(run_time_min) AS run,
        sum(downtime_min) AS down, sum(units_produced)::BIGINT AS units, sum(defects)::BIGINT AS bad,
        run / nullif(planned, 0) AS a, units / nullif(0.5 * run, 0) AS p,
        (units - bad) / nullif(units, 0) AS q, a * p * q AS o
    FROM production_records JOIN machines USING (machine_id)
    WHERE year(shift_date) = 2023
    GROUP BY 1, 2, 3, 4
)
SELECT machine_id, machine_type, plant_section,
    year(first_day)::INT AS year, month(first_day)::INT AS month, monthname(first_day) AS month_name,
    round(a + sign(a) * 1e-9, 4) AS availability, round(p + sign(p) * 1e-9, 4) AS performance,
    round(q + sign(q) * 1e-9, 4) AS quality, round(o + sign(o) * 1e-9, 4) AS oee,
    down AS total_downtime_min, units AS total_units, bad AS total_defects, n AS shift_count
FROM months
