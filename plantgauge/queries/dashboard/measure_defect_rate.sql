SELECT machine_id,
    coalesce(sum(defects) / nullif(sum(units_produced), 0), 0) AS defect_rate
FROM production_records
GROUP BY ALL
