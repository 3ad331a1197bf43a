WITH facts AS (
    SELECT *, CASE WHEN year(shift_date) = 2023 THEN shift_date END AS known_day
    FROM production_records LEFT JOIN machines USING (machine_id)
)
SELECT shift_date, machine_id, production_id, machine_type, line, plant_section,
    dayname(known_day) AS day_of_week, day(known_day)::INT AS day_of_month, month(known_day)::INT AS month,
    monthname(known_day) AS month_name, 'Q' || quarter(known_day) AS quarter, year(known_day)::INT AS year,
    weekofyear(known_day)::INT AS week_number, (isodow(known_day) >= 6)::INT AS is_weekend
FROM facts
