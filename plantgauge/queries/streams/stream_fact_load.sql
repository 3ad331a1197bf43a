SELECT production_id, machine_id, shift_date, downtime_min, (received_at::DATE - shift_date)::INT AS delay_days,
    CASE WHEN machine_id IS NULL THEN 'null_machine_id' WHEN downtime_min < 0 THEN 'negative_downtime'
        ELSE 'loaded' END AS outcome
FROM production_records
