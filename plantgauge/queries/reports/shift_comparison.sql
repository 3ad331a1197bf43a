WITH shifts AS (
    SELECT shift, avg(downtime_min) AS mean_down, avg(units_produced) AS mean_units, avg(defects) AS mean_bad,
        count(*) AS n, sum(planned_time_min) AS planned, sum(run_time_min) AS run,
        sum(units_produced)::BIGINT AS units, sum(defects)::BIGINT AS bad,
        run / nullif(planned, 0) AS a, units / nullif(0.5 * run, 0) AS p,
        (units - bad) / nullif(units, 0) AS q, a * p * q AS o
    FROM production_records
    GROUP BY shift
)
SELECT shift, n AS total_shifts, round(mean_down + sign(mean_down) * 1e-9, 1) AS avg_downtime_min,
    round(mean_units + sign(mean_units) * 1e-9, 1) AS avg_units,
    round(mean_bad + sign(mean_bad) * 1e-9, 2) AS avg_defects, round(100 * o + sign(o) * 1e-9, 2) AS oee_pct
FROM shifts
