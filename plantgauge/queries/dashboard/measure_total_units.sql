SELECT plant_section, CASE WHEN year(shift_date) = 2023 THEN 2023 END AS year,
    CASE WHEN year(shift_date) = 2023 THEN month(shift_date)::INT END AS month,
    coalesce(sum(units_produced), 0)::BIGINT AS total_units
FROM production_records LEFT JOIN machines USING (machine_id)
GROUP BY ALL
