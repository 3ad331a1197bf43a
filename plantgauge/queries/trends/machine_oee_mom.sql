WITH months AS (
    SELECT machine_id, date_trunc('month', shift_date)::DATE AS month_start,
        coalesce(sum(planned_time_min), 0) AS planned,
        coalesce(sum(run_time_min), 0) AS run,
        coalesce(sum(units_produced), 0)::BIGINT AS units, coalesce(sum(defects), 0)::BIGINT AS bad,
        coalesce(run / nullif(planned, 0), 0) AS a, coalesce(units / nullif(0.5 * run, 0), 0) AS p,
        coalesce((units - bad) / nullif(units, 0), 0) AS q, a * p * q AS o
    FROM production_records
    WHERE year(shift_date) = 2023
    GROUP BY machine_id, month_start
)
SELECT m.machine_id, m.month_start, m.o AS oee, earlier.o AS prev_oee,
    if(earlier.o <> 0 AND abs(m.o - earlier.o) >= 1e-12, (m.o - earlier.o) / earlier.o, 0) AS mom_change
FROM months m
LEFT JOIN months earlier
    ON earlier.month_start = m.month_start - INTERVAL 1 MONTH AND earlier.machine_id IS NOT DISTINCT FROM m.machine_id
