WITH facts AS (
    SELECT * FROM production_records JOIN machines USING (machine_id) WHERE year(shift_date) = 2023
),
spans AS (
    SELECT DISTINCT plant_section AS section, shift_date AS day, 'now' AS span, shift_date AS until FROM facts
    UNION
    SELECT plant_section, shift_date, 'then',
        if(shift_date = last_day(shift_date), last_day(shift_date - INTERVAL 1 MONTH), shift_date - INTERVAL 1 MONTH)
    FROM facts
),
measured AS (
    SELECT section, day, span, coalesce(sum(planned_time_min), 0) AS planned,
        coalesce(sum(run_time_min), 0) AS run,
        coalesce(sum(units_produced), 0)::BIGINT AS units, coalesce(sum(defects), 0)::BIGINT AS bad,
        coalesce(run / nullif(planned, 0), 0) AS a, coalesce(units / nullif(0.5 * run, 0), 0) AS p,
        coalesce((units - bad) / nullif(units, 0), 0) AS q, a * p * q AS o
    FROM spans
    JOIN facts
        ON plant_section IS NOT DISTINCT FROM section AND last_day(shift_date) = last_day(until) AND shift_date <= until
    GROUP BY 1, 2, 3
)
SELECT section AS plant_section, day AS shift_date, max(o) FILTER (span = 'now') AS oee,
    max(o) FILTER (span = 'then') AS prev_oee,
    if(prev_oee <> 0 AND abs(oee - prev_oee) > 1e-12, (oee - prev_oee) / prev_oee, 0) AS mom_change
FROM measured
GROUP BY section, day
