WITH periods AS (
    SELECT if(grouping(month) = 1, 'all', month) AS period,
        coalesce(sum(planned_time_min), 0) AS planned,
        coalesce(sum(run_time_min), 0) AS run, coalesce(sum(downtime_min), 0) AS down,
        coalesce(sum(units_produced), 0)::BIGINT AS units, coalesce(sum(defects), 0)::BIGINT AS bad,
        count(nullif(failure_type, '')) AS failed,
        coalesce(run / nullif(planned, 0), 0) AS a, coalesce(units / nullif(0.5 * run, 0), 0) AS p,
        coalesce((units - bad) / nullif(units, 0), 0) AS q, a * p * q AS o
    FROM (SELECT *, strftime(shift_date, '%Y-%m') AS month FROM production_records)
    GROUP BY ROLLUP (month)
)
SELECT period, a AS availability, p AS performance, q AS quality, o AS oee,
    CASE WHEN o > 0.85 + 1e-9 THEN 'green' WHEN o > 0.65 + 1e-9 THEN 'yellow' ELSE 'red' END AS band,
    coalesce(bad / nullif(units, 0), 0) AS defect_rate, coalesce(down / nullif(planned, 0), 0) AS downtime_ratio,
    units AS total_units, failed AS failure_count
FROM periods
WHERE period IS NOT NULL
