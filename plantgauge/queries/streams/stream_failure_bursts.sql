WITH marked AS (
    SELECT *,
        coalesce(shift_date - lag(shift_date) OVER (PARTITION BY machine_id ORDER BY shift_date) > 2, true) AS opens
    FROM production_records
    WHERE failure_type <> '' AND machine_id IS NOT NULL AND shift_date IS NOT NULL
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY machine_id ORDER BY shift_date) AS burst FROM marked
)
SELECT machine_id, min(shift_date) AS first_date, max(shift_date) AS last_date, count(*) AS failure_count,
    coalesce(sum(downtime_min), 0) AS total_downtime_min
FROM numbered
GROUP BY machine_id, burst
HAVING count(*) >= 2
