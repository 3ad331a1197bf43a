WITH cells AS (
    SELECT machine_id, shift, coalesce(nullif(failure_type, ''), 'No Failure') AS label,
        count(*) AS n, coalesce(sum(planned_time_min), 0) AS planned,
        coalesce(sum(run_time_min), 0) AS run, coalesce(sum(downtime_min), 0) AS down,
        coalesce(sum(units_produced), 0)::BIGINT AS units, coalesce(sum(defects), 0)::BIGINT AS bad,
        coalesce(run / nullif(planned, 0), 0) AS a, coalesce(units / nullif(0.5 * run, 0), 0) AS p,
        coalesce((units - bad) / nullif(units, 0), 0) AS q, a * p * q AS o
    FROM production_records JOIN machines USING (machine_id)
    WHERE shift_date BETWEEN '2023-04-01' AND '2023-09-30' AND plant_section IN ('Machining', 'Pressing')
        AND machine_type IN ('L', 'M') AND shift IN ('Day', 'Night')
    GROUP BY 1, 2, 3
)
SELECT machine_id, shift, label AS failure_type, n AS record_count,
    coalesce(down / nullif(planned, 0), 0) AS downtime_ratio, o AS oee
FROM cells
