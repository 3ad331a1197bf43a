WITH gaps AS (
    SELECT machine_id, shift_date - lag(shift_date) OVER (PARTITION BY machine_id ORDER BY shift_date) AS gap
    FROM (SELECT DISTINCT machine_id, shift_date FROM production_records WHERE failure_type <> '')
)
SELECT m.machine_id, count(nullif(failure_type, '')) AS failure_count,
    sum(run_time_min) / nullif(failure_count, 0) AS mtbf_min,
    avg(downtime_min) FILTER (failure_type <> '') AS mttr_min,
    (SELECT median(gap::DOUBLE) FROM gaps WHERE gaps.machine_id = m.machine_id) AS median_gap_days,
    max(shift_date) FILTER (failure_type <> '') AS last_failure_date
FROM machines m LEFT JOIN production_records USING (machine_id)
GROUP BY m.machine_id
