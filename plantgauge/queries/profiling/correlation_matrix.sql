WITH cells AS MATERIALIZED (
    SELECT row_id, name, if(isnan(value), NULL, value::DOUBLE) AS value, list_position(
        ['run_time_min', 'downtime_min', 'units_produced', 'defects', 'tool_wear_min'], name
    ) AS place
    FROM (SELECT row_number() OVER () AS row_id, * FROM production_records)
    UNPIVOT INCLUDE NULLS (
        value FOR name IN (run_time_min, downtime_min, units_produced, defects, tool_wear_min)
    )
)
SELECT a.name AS column_a, b.name AS column_b, count(a.value + b.value) AS n_pairs,
    nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS correlation
FROM cells a JOIN cells b ON a.row_id = b.row_id AND a.place > b.place
GROUP BY a.name, b.name
