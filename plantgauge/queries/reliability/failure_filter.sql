SELECT * EXCLUDE (received_at)
FROM production_records
WHERE failure_type <> ''
