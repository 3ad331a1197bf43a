SELECT 'stop_reason' AS column_name, stop_reason AS category, count(*) AS n_rows,
    row_number() OVER (ORDER BY n_rows DESC, category)::INT AS rank_no
FROM planned_stops
WHERE stop_reason IS NOT NULL
GROUP BY stop_reason
