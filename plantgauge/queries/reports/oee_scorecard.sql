WITH plant AS (
    SELECT sum(planned_time_min) AS planned, sum(run_time_min) AS run,
        sum(units_produced)::BIGINT AS units, sum(defects)::BIGINT AS bad,
        run / nullif(planned, 0) AS a, units / nullif(0.5 * run, 0) AS p,
        (units - bad) / nullif(units, 0) AS q, a * p * q AS o
    FROM production_records
)
SELECT round(100 * a + sign(a) * 1e-9, 2) AS availability_pct, round(100 * p + sign(p) * 1e-9, 2) AS performance_pct,
    round(100 * q + sign(q) * 1e-9, 2) AS quality_pct, round(100 * o + sign(o) * 1e-9, 2) AS oee_pct
FROM plant
