WITH spans AS (
    SELECT DISTINCT machine_id, shift_date AS day, unnest([1, 7, 28]) AS days FROM production_records
),
measured AS (
    SELECT spans.machine_id, day, days,
        count(*) AS n, sum(planned_time_min) AS planned, sum(run_time_min) AS run,
        sum(units_produced)::BIGINT AS units, sum(defects)::BIGINT AS bad,
        run / nullif(planned, 0) AS a, units / nullif(0.5 * run, 0) AS p,
        (units - bad) / nullif(units, 0) AS q, a * p * q AS o
    FROM spans
    JOIN production_records r ON r.machine_id = spans.machine_id AND shift_date > day - days AND shift_date <= day
    GROUP BY 1, 2, 3
)
SELECT machine_id, day AS shift_date, max(o) FILTER (days = 1) AS oee_1d, max(o) FILTER (days = 7) AS oee_7d,
    max(o) FILTER (days = 28) AS oee_28d, max(n) AS records_28d
FROM measured
GROUP BY machine_id, day
