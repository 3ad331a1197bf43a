WITH days AS (
    SELECT DATE '2023-01-01' + range::INT AS date_key FROM range(365)
)
SELECT date_key,
    dayname(date_key) AS day_of_week, day(date_key)::INT AS day_of_month, month(date_key)::INT AS month,
    monthname(date_key) AS month_name, 'Q' || quarter(date_key) AS quarter, year(date_key)::INT AS year,
    weekofyear(date_key)::INT AS week_number, (isodow(date_key) >= 6)::INT AS is_weekend,
    count(production_id) AS record_count, coalesce(sum(units_produced), 0)::BIGINT AS total_units,
    coalesce(sum(defects), 0)::BIGINT AS total_defects, coalesce(sum(downtime_min), 0) AS total_downtime_min
FROM days LEFT JOIN production_records ON shift_date = date_key
GROUP BY date_key
