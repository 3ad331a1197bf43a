WITH matches AS (
    SELECT *, shift_date BETWEEN '2023-03-01' AND '2023-03-31' AS on_date, machine_id = 'M004' AS on_machine,
        shift = 'Night' AS in_shift, failure_type <> '' AS failed,
        unnest([
            CASE WHEN on_date THEN 'date' END, CASE WHEN on_machine THEN 'machine' END,
            CASE WHEN in_shift THEN 'shift' END, CASE WHEN failed THEN 'failure' END,
            CASE WHEN on_date AND on_machine AND in_shift AND failed THEN 'all_four' END
        ]) AS lookup
    FROM production_records
)
SELECT lookup, count(production_id) AS record_count, sum(downtime_min) AS total_downtime_min,
    sum(units_produced)::BIGINT AS total_units, min(production_id) AS first_id, max(production_id) AS last_id
FROM (SELECT unnest(['date', 'machine', 'shift', 'failure', 'all_four']) AS lookup) LEFT JOIN matches USING (lookup)
GROUP BY lookup
