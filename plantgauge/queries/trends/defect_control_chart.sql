WITH days AS (
    SELECT machine_id, shift_date, sum(units_produced)::BIGINT AS total_units, sum(defects)::BIGINT AS total_defects
    FROM production_records
    WHERE machine_id IS NOT NULL AND shift_date IS NOT NULL
        AND units_produced > 0 AND defects BETWEEN 0 AND units_produced
    GROUP BY machine_id, shift_date
),
centers AS (
    SELECT machine_id, sum(total_defects) / sum(total_units) AS center_rate FROM days GROUP BY machine_id
)
SELECT days.*, total_defects / total_units AS defect_rate, center_rate,
    center_rate + 3 * sqrt(center_rate * (1 - center_rate) / total_units) AS upper_limit
FROM days JOIN centers USING (machine_id)
WHERE defect_rate > upper_limit + 1e-9
