SELECT shift_date, production_id, machine_id,
    dayname(shift_date) AS day_of_week, day(shift_date)::INT AS day_of_month, month(shift_date)::INT AS month,
    monthname(shift_date) AS month_name, 'Q' || quarter(shift_date) AS quarter, year(shift_date)::INT AS year,
    weekofyear(shift_date)::INT AS week_number, (isodow(shift_date) >= 6)::INT AS is_weekend
FROM production_records
WHERE year(shift_date) = 2023
