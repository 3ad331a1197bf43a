SELECT count(*) AS n_rows, count(DISTINCT machine_id) AS n_machines, count(DISTINCT shift_date) AS n_days,
    min(shift_date) AS first_date, max(shift_date) AS last_date
FROM production_records
