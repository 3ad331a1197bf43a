WITH listed AS (
    SELECT * FROM production_records JOIN machines USING (machine_id)
),
of_year AS (
    SELECT * FROM production_records WHERE year(shift_date) = 2023
)
SELECT 'oee_scorecard' AS report_name, 1 AS report_no, 1::BIGINT AS n_rows
UNION ALL SELECT 'top_downtime_machines', 2, least(count(DISTINCT machine_id), 5) FROM listed
UNION ALL SELECT 'weekly_defect_trend', 3, count(DISTINCT weekofyear(shift_date)) FROM of_year
UNION ALL SELECT 'shift_comparison', 4, count(DISTINCT [shift]) FROM production_records
UNION ALL SELECT 'failure_pareto', 5, count(DISTINCT nullif(failure_type, '')) FROM production_records
UNION ALL SELECT 'oee_machine_month_report', 6, count(DISTINCT (machine_id, month(shift_date)))
    FROM listed WHERE year(shift_date) = 2023
UNION ALL SELECT 'failure_matrix', 7, count(DISTINCT [machine_id, shift, nullif(failure_type, '')]) FROM listed
UNION ALL SELECT 'monthly_oee_mom', 8, count(DISTINCT month(shift_date)) FROM of_year
UNION ALL SELECT 'section_summary', 9, count(DISTINCT [plant_section]) FROM listed
