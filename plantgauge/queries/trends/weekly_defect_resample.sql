WITH dated AS (
    SELECT *, shift_date + (7 - isodow(shift_date))::INT AS week_end FROM production_records
),
weeks AS (
    SELECT unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end FROM dated
)
SELECT week_end, coalesce(sum(dated.defects), 0)::BIGINT AS defects,
    coalesce(sum(units_produced), 0)::BIGINT AS produced,
    coalesce(sum(dated.defects), 0) / nullif(produced, 0) AS defect_rate
FROM weeks LEFT JOIN dated USING (week_end)
GROUP BY week_end
