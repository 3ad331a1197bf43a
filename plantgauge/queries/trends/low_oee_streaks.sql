WITH days AS (
    SELECT machine_id, shift_date, row_number() OVER (PARTITION BY machine_id ORDER BY shift_date) AS day_no,
        sum(planned_time_min) AS planned, sum(run_time_min) AS run,
        sum(units_produced)::BIGINT AS units, sum(defects)::BIGINT AS bad,
        run / nullif(planned, 0) AS a, units / nullif(0.5 * run, 0) AS p,
        (units - bad) / nullif(units, 0) AS q, a * p * q AS o
    FROM production_records
    WHERE machine_id IS NOT NULL AND shift_date IS NOT NULL
    GROUP BY machine_id, shift_date
),
red_days AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY machine_id ORDER BY shift_date) AS streak
    FROM days
    WHERE o <= 0.65 + 1e-9
)
SELECT machine_id, min(shift_date) AS first_date, max(shift_date) AS last_date, count(*) AS n_days, min(o) AS worst_oee
FROM red_days
GROUP BY machine_id, streak
HAVING n_days >= 3
