WITH cells AS (
    SELECT line, CASE WHEN year(shift_date) = 2023 THEN 'Q' || quarter(shift_date) END AS quarter,
        coalesce(sum(planned_time_min), 0) AS planned,
        coalesce(sum(run_time_min), 0) AS run,
        coalesce(sum(units_produced), 0)::BIGINT AS units, coalesce(sum(defects), 0)::BIGINT AS bad,
        coalesce(run / nullif(planned, 0), 0) AS a, coalesce(units / nullif(0.5 * run, 0), 0) AS p,
        coalesce((units - bad) / nullif(units, 0), 0) AS q, a * p * q AS o
    FROM production_records LEFT JOIN machines USING (machine_id)
    GROUP BY 1, 2
)
SELECT line, quarter, o AS oee
FROM cells
