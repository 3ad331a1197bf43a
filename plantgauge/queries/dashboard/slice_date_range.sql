WITH months AS (
    SELECT year(shift_date)::INT AS year, month(shift_date)::INT AS month,
        coalesce(sum(planned_time_min), 0) AS planned,
        coalesce(sum(run_time_min), 0) AS run, coalesce(sum(downtime_min), 0) AS down,
        coalesce(sum(units_produced), 0)::BIGINT AS units, coalesce(sum(defects), 0)::BIGINT AS bad,
        count(nullif(failure_type, '')) AS failed,
        coalesce(run / nullif(planned, 0), 0) AS a, coalesce(units / nullif(0.5 * run, 0), 0) AS p,
        coalesce((units - bad) / nullif(units, 0), 0) AS q, a * p * q AS o
    FROM production_records
    WHERE shift_date BETWEEN '2023-04-01' AND '2023-09-30'
    GROUP BY 1, 2
)
SELECT year, month, a AS availability, p AS performance, q AS quality, o AS oee,
    coalesce(bad / nullif(units, 0), 0) AS defect_rate, down AS total_downtime_min,
    coalesce(down / nullif(planned, 0), 0) AS downtime_ratio, units AS total_units, failed AS failure_count
FROM months
