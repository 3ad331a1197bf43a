WITH facts AS (
    SELECT *, CASE WHEN year(shift_date) = 2023 THEN 'Q' || quarter(shift_date) END AS quarter
    FROM production_records LEFT JOIN machines USING (machine_id)
),
cells AS (
    SELECT grouping(plant_section, machine_type, quarter, shift)::INT AS rolled_up,
        plant_section, machine_type, quarter, shift,
        count(*) AS n, coalesce(sum(planned_time_min), 0) AS planned,
        coalesce(sum(run_time_min), 0) AS run, coalesce(sum(downtime_min), 0) AS down,
        coalesce(sum(units_produced), 0)::BIGINT AS units, coalesce(sum(defects), 0)::BIGINT AS bad,
        count(nullif(failure_type, '')) AS failed,
        coalesce(run / nullif(planned, 0), 0) AS a, coalesce(units / nullif(0.5 * run, 0), 0) AS p,
        coalesce((units - bad) / nullif(units, 0), 0) AS q, a * p * q AS o
    FROM facts
    GROUP BY CUBE (plant_section, machine_type, quarter, shift)
)
SELECT rolled_up, plant_section, machine_type, quarter, shift,
    a AS availability, p AS performance, q AS quality, o AS oee,
    coalesce(bad / nullif(units, 0), 0) AS defect_rate, down AS total_downtime_min,
    coalesce(down / nullif(planned, 0), 0) AS downtime_ratio, units AS total_units, failed AS failure_count
FROM cells
WHERE n > 0
