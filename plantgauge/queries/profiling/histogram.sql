WITH cells AS (
    SELECT column_name, value::DOUBLE AS value
    FROM production_records
    UNPIVOT (value FOR column_name IN (run_time_min, downtime_min, units_produced, defects))
    WHERE NOT isnan(value)
),
ranges AS (
    SELECT column_name, avg(value) AS column_mean, if(min(value) = max(value), 0.5, 0) AS margin,
        min(value) - margin AS low, (max(value) + margin - low) / 40 AS width
    FROM cells
    GROUP BY column_name
),
bins AS (
    SELECT *, low + (bin_no - 1) * width AS bin_low, low + bin_no * width AS bin_high
    FROM (SELECT *, unnest(generate_series(1, 40))::INT AS bin_no FROM ranges)
)
SELECT bins.column_name, bin_no, bin_low, bin_high, count(value) AS n_values, column_mean
FROM bins
LEFT JOIN cells
    ON cells.column_name = bins.column_name AND value >= bin_low - 1e-9 AND (value < bin_high - 1e-9 OR bin_no = 40)
GROUP BY ALL
