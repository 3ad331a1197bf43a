WITH per_machine AS (
    SELECT machine_id, machine_type, plant_section, sum(downtime_min) AS down,
        down / nullif(sum(planned_time_min), 0) AS part, count(nullif(failure_type, '')) AS failure_count
    FROM production_records JOIN machines USING (machine_id)
    GROUP BY machine_id, machine_type, plant_section
)
SELECT machine_id, machine_type, plant_section, round(down + sign(down) * 1e-9, 1) AS total_downtime_min,
    round(100 * part + sign(part) * 1e-9, 2) AS downtime_pct, failure_count,
    row_number() OVER (ORDER BY total_downtime_min DESC NULLS LAST, machine_id)::INT AS rank_no
FROM per_machine
QUALIFY rank_no <= 5
