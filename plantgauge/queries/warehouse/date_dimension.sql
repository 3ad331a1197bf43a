WITH years AS (
    SELECT coalesce(min(year(shift_date)), 2023) AS first_year, coalesce(max(year(shift_date)), 2023) AS last_year
    FROM production_records
),
days AS (
    SELECT unnest(
        generate_series(make_date(first_year, 1, 1), make_date(last_year, 12, 31), INTERVAL 1 DAY)
    )::DATE AS date_key
    FROM years
)
SELECT date_key,
    dayname(date_key) AS day_of_week, day(date_key)::INT AS day_of_month, month(date_key)::INT AS month,
    monthname(date_key) AS month_name, 'Q' || quarter(date_key) AS quarter, year(date_key)::INT AS year,
    weekofyear(date_key)::INT AS week_number, (isodow(date_key) >= 6)::INT AS is_weekend
FROM days
