SELECT line, date_trunc('month', shift_date)::DATE AS month_start, round(sum(planned_time_min), 1) AS planned_min,
    round(sum(planned_time_min - run_time_min), 1) AS availability_loss_min,
    round(sum(run_time_min - units_produced / 0.5), 1) AS performance_loss_min,
    round(sum(defects / 0.5), 1) AS quality_loss_min, round(sum((units_produced - defects) / 0.5), 1) AS productive_min,
    CASE WHEN availability_loss_min >= greatest(performance_loss_min, quality_loss_min) THEN 'availability'
        WHEN performance_loss_min >= quality_loss_min THEN 'performance' ELSE 'quality' END AS main_loss
FROM production_records JOIN machines USING (machine_id)
WHERE shift_date IS NOT NULL AND planned_time_min + run_time_min + units_produced + defects IS NOT NULL
GROUP BY line, month_start
