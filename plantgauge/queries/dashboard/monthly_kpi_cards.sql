WITH months AS (
    SELECT date_trunc('month', shift_date)::DATE AS month_start,
        coalesce(sum(planned_time_min), 0) AS planned,
        coalesce(sum(run_time_min), 0) AS run,
        coalesce(sum(units_produced), 0)::BIGINT AS units, coalesce(sum(defects), 0)::BIGINT AS bad,
        coalesce(run / nullif(planned, 0), 0) AS a, coalesce(units / nullif(0.5 * run, 0), 0) AS p,
        coalesce((units - bad) / nullif(units, 0), 0) AS q, a * p * q AS o
    FROM production_records
    WHERE shift_date IS NOT NULL
    GROUP BY month_start
)
SELECT month_start, a AS availability, p AS performance, q AS quality
FROM months
