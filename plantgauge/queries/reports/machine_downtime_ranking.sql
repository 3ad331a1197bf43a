SELECT machine_id, round(coalesce(sum(downtime_min), 0), 1) AS total_downtime_min,
    row_number() OVER (ORDER BY total_downtime_min, machine_id) AS rank_no
FROM production_records
WHERE machine_id IS NOT NULL
GROUP BY machine_id
