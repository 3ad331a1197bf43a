WITH months AS (
    SELECT machine_id, date_trunc('month', shift_date)::DATE AS month_start,
        sum(planned_time_min) AS planned, sum(run_time_min) AS run,
        sum(downtime_min) AS down, sum(units_produced)::BIGINT AS units, sum(defects)::BIGINT AS bad,
        run / nullif(planned, 0) AS a, units / nullif(0.5 * run, 0) AS p,
        (units - bad) / nullif(units, 0) AS q, a * p * q AS o
    FROM production_records JOIN machines USING (machine_id)
    WHERE year(shift_date) = 2023
    GROUP BY 1, 2
),
kpis AS (
    SELECT m.machine_id, m.month_start, m.a AS availability, m.p AS performance, m.q AS quality, m.o AS oee,
        m.bad / nullif(m.units, 0) AS defect_rate, m.down / nullif(m.planned, 0) AS downtime_ratio,
        (m.o - earlier.o) / nullif(earlier.o, 0) AS change, if(abs(change) < 1e-12, 0, change) AS mom_change
    FROM months m
    LEFT JOIN months earlier
        ON earlier.machine_id = m.machine_id AND earlier.month_start = m.month_start - INTERVAL 1 MONTH
),
targets (kpi, target) AS (
    VALUES ('availability', 0.90::DOUBLE), ('performance', 0.95), ('quality', 0.99), ('oee', 0.85),
        ('defect_rate', 0.01), ('downtime_ratio', 0.10), ('mom_change', 0)
)
SELECT machine_id, month_start, kpi, kpi_value, target,
    CASE WHEN kpi = 'mom_change' THEN kpi_value > 1e-9
        WHEN kpi IN ('defect_rate', 'downtime_ratio') THEN kpi_value <= target + 1e-9
        ELSE kpi_value >= target - 1e-9 END AS met
FROM kpis
UNPIVOT INCLUDE NULLS (
    kpi_value FOR kpi IN (availability, performance, quality, oee, defect_rate, downtime_ratio, mom_change)
)
JOIN targets USING (kpi)
