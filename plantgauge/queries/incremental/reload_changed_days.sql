SELECT shift_date, count(*) FILTER (received_at < '2023-12-01') AS rows_before, count(*) AS rows_after,
    max(received_at) >= '2023-12-01' AS reloaded, coalesce(sum(units_produced), 0)::BIGINT AS total_units
FROM production_records
GROUP BY shift_date
