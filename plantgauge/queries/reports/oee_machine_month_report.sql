WITH months AS (
    SELECT machine_id, date_trunc('month', shift_date) AS first_day,
        sum(planned_time_min) AS planned, sum(run_time_min) AS run,
        sum(downtime_min) AS down, sum(units_produced)::BIGINT AS units, sum(defects)::BIGINT AS bad,
        run / nullif(planned, 0) AS a, units / nullif(0.5 * run, 0) AS p,
        (units - bad) / nullif(units, 0) AS q, a * p * q AS o,
        round(a + sign(a) * 1e-9, 4) AS a4, round(p + sign(p) * 1e-9, 4) AS p4,
        round(q + sign(q) * 1e-9, 4) AS q4, round(o + sign(o) * 1e-9, 4) AS o4
    FROM production_records JOIN machines USING (machine_id)
    WHERE year(shift_date) = 2023
    GROUP BY 1, 2
)
SELECT machine_id, year(first_day)::INT AS year, month(first_day)::INT AS month, monthname(first_day) AS month_name,
    round(100 * a4 + sign(a4) * 1e-9, 1) AS availability_pct, round(100 * p4 + sign(p4) * 1e-9, 1) AS performance_pct,
    round(100 * q4 + sign(q4) * 1e-9, 1) AS quality_pct, round(100 * o4 + sign(o4) * 1e-9, 1) AS oee_pct,
    down AS total_downtime_min, units AS total_units, bad AS total_defects,
    row_number() OVER (ORDER BY machine_id, first_day) AS row_no
FROM months
