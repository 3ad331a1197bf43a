WITH sections AS (
    SELECT plant_section, count(DISTINCT machine_id) AS active,
        sum(planned_time_min) AS planned, sum(run_time_min) AS run,
        sum(downtime_min) AS down, sum(units_produced)::BIGINT AS units, sum(defects)::BIGINT AS bad,
        run / nullif(planned, 0) AS a, units / nullif(0.5 * run, 0) AS p,
        (units - bad) / nullif(units, 0) AS q, a * p * q AS o,
        bad / nullif(units, 0) AS scrap, down / nullif(planned, 0) AS lost
    FROM production_records JOIN machines USING (machine_id)
    GROUP BY plant_section
)
SELECT plant_section, active AS machines, units AS total_units, bad AS total_defects,
    round(100 * scrap + sign(scrap) * 1e-9, 2) AS defect_rate_pct,
    round(100 * lost + sign(lost) * 1e-9, 2) AS downtime_pct, round(100 * o + sign(o) * 1e-9, 2) AS oee_pct,
    row_number() OVER (ORDER BY oee_pct DESC NULLS LAST, plant_section NULLS LAST)::INT AS rank_no
FROM sections
