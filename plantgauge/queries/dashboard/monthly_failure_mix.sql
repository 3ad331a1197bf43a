SELECT date_trunc('month', shift_date)::DATE AS month_start, failure_type, count(*) AS failure_count
FROM production_records
WHERE shift_date IS NOT NULL AND failure_type <> ''
GROUP BY ALL
