SELECT line,
    coalesce((sum(units_produced) - coalesce(sum(defects), 0)) / nullif(sum(units_produced), 0), 0) AS quality
FROM production_records LEFT JOIN machines USING (machine_id)
GROUP BY ALL
