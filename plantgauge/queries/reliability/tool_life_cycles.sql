WITH marked AS (
    SELECT *, row_number() OVER in_order AS place,
        coalesce(tool_wear_min < lag(tool_wear_min) OVER in_order, true) AS new_tool
    FROM production_records
    WHERE machine_id IS NOT NULL AND shift_date IS NOT NULL AND tool_wear_min IS NOT NULL AND shift IN ('Day', 'Night')
    WINDOW in_order AS (PARTITION BY machine_id ORDER BY shift_date, shift = 'Night', production_id)
),
numbered AS (
    SELECT *, sum(new_tool::INT) OVER (PARTITION BY machine_id ORDER BY place)::BIGINT AS tool_no FROM marked
)
SELECT machine_id, tool_no, min(shift_date) AS first_date, max(shift_date) AS last_date, count(*) AS n_records,
    max(tool_wear_min) AS life_min, coalesce(sum(units_produced), 0)::BIGINT AS total_units,
    CASE WHEN bool_or(failure_type = 'TWF') THEN 'broke'
        WHEN tool_no = max(tool_no) OVER (PARTITION BY machine_id) THEN 'in_use' ELSE 'changed' END AS outcome
FROM numbered
GROUP BY machine_id, tool_no
