WITH machine_months AS (
    SELECT machine_id, date_trunc('month', shift_date)::DATE AS month, sum(units_produced - defects) AS good,
        sum(0.5 * planned_time_min) AS capacity
    FROM production_records
    WHERE year(shift_date) = 2023 AND units_produced - defects IS NOT NULL AND planned_time_min > 0
    GROUP BY 1, 2
),
plant AS (
    SELECT month, sum(good) AS good, sum(capacity) AS capacity FROM machine_months GROUP BY month
),
steps AS (
    SELECT later.month AS month_start, earlier.month AS month_before, later.capacity AS c1, earlier.capacity AS c0,
        earlier.good / c0 AS baseline, later.good / c1 - baseline AS plant_change
    FROM plant later JOIN plant earlier ON earlier.month = later.month - INTERVAL 1 MONTH
)
SELECT month_start, machine_id,
    coalesce(sum((good - baseline * capacity) / c1) FILTER (month = month_start), 0)
        - coalesce(sum((good - baseline * capacity) / c0) FILTER (month = month_before), 0) AS contribution,
    plant_change
FROM steps JOIN machine_months ON month IN (month_start, month_before)
GROUP BY month_start, machine_id, plant_change
