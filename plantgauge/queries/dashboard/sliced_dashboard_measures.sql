WITH periods(slice_name, is_current, first_day, last_day) AS (
    VALUES ('march', true, DATE '2023-03-10', DATE '2023-03-20'), ('march', false, '2023-02-10', '2023-02-20'),
        ('quarter', true, '2023-04-01', '2023-06-30'), ('quarter', false, '2023-03-01', '2023-05-31'),
        ('new_year', true, '2023-12-27', '2024-01-07'), ('new_year', false, '2023-11-27', '2023-12-07')
), cells AS (
    SELECT slice_name, is_current, plant_section,
        coalesce(sum(planned_time_min), 0) AS planned, coalesce(sum(downtime_min), 0) AS down,
        coalesce(sum(units_produced), 0)::BIGINT AS units, coalesce(sum(defects), 0)::BIGINT AS bad,
        count(nullif(failure_type, '')) AS failures,
        coalesce(sum(run_time_min) / nullif(planned, 0), 0) AS a,
        coalesce(units / nullif(sum(run_time_min * coalesce(units_per_min, 0.5)), 0), 0) AS p,
        coalesce((units - bad) / nullif(units, 0), 0) AS q, a * p * q AS o
    FROM production_records
    LEFT JOIN machines USING (machine_id)
    LEFT JOIN ideal_rates USING (machine_type)
    JOIN periods ON shift_date BETWEEN first_day AND last_day
    WHERE CASE slice_name WHEN 'quarter' THEN machine_type IN ('L', 'H') WHEN 'new_year' THEN shift = 'Night'
        ELSE true END
    GROUP BY 1, 2, 3
)
SELECT c.slice_name, c.plant_section, c.a AS availability, c.p AS performance, c.q AS quality, c.o AS oee,
    coalesce(c.bad / nullif(c.units, 0), 0) AS defect_rate, c.down AS total_downtime_min,
    coalesce(c.down / nullif(c.planned, 0), 0) AS downtime_ratio, c.units AS total_units, c.failures AS failure_count,
    earlier.o AS prev_oee,
    if(earlier.o <> 0 AND abs(c.o - earlier.o) >= 1e-12, (c.o - earlier.o) / earlier.o, 0) AS mom_change
FROM cells c
LEFT JOIN cells earlier ON NOT earlier.is_current AND earlier.slice_name = c.slice_name
    AND earlier.plant_section IS NOT DISTINCT FROM c.plant_section
WHERE c.is_current
