WITH weeks AS (
    SELECT year(shift_date)::INT AS year, weekofyear(shift_date)::INT AS week_number, min(shift_date) AS week_start,
        sum(defects)::BIGINT AS total_defects, sum(units_produced)::BIGINT AS total_produced,
        total_defects / nullif(total_produced, 0) AS rate
    FROM production_records
    WHERE year(shift_date) = 2023
    GROUP BY 1, 2
)
SELECT * EXCLUDE (rate), round(100 * rate + sign(rate) * 1e-9, 3) AS defect_rate_pct
FROM weeks
