WITH months AS (
    SELECT machine_id, date_trunc('month', shift_date)::DATE AS month_start,
        count(DISTINCT date_trunc('month', received_at)) AS n_loads,
        date_trunc('month', max(received_at))::DATE AS last_load,
        count(*) AS n, sum(planned_time_min) AS planned, sum(run_time_min) AS run,
        sum(downtime_min) AS down, sum(units_produced)::BIGINT AS units, sum(defects)::BIGINT AS bad,
        run / nullif(planned, 0) AS a, units / nullif(0.5 * run, 0) AS p,
        (units - bad) / nullif(units, 0) AS q, a * p * q AS o
    FROM production_records
    WHERE machine_id IS NOT NULL AND shift_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT machine_id, month_start, n AS record_count, n_loads, last_load, units AS total_units,
    down AS total_downtime_min, o AS oee
FROM months
