WITH months AS (
    SELECT plant_section, date_trunc('month', shift_date)::DATE AS month_start, machine_id,
        sum(downtime_min)::DECIMAL(30, 1) AS down
    FROM production_records JOIN machines USING (machine_id)
    WHERE year(shift_date) = 2023 AND downtime_min IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT plant_section, month_start,
    row_number() OVER (PARTITION BY plant_section, month_start ORDER BY down DESC, machine_id)::INT AS rank_no,
    machine_id, down::DOUBLE AS total_downtime_min,
    down::DOUBLE / nullif(sum(down) OVER (PARTITION BY plant_section, month_start), 0)::DOUBLE AS section_share
FROM months
QUALIFY rank_no <= 3
