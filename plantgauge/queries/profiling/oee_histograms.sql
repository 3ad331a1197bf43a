WITH unclipped AS (
    SELECT *, run_time_min / planned_time_min AS a, units_produced / (0.5 * run_time_min) AS p,
        (units_produced - defects) / if(units_produced = 0, 1, units_produced) AS q, a * p * q AS o
    FROM production_records
),
cleaned AS (
    SELECT * EXCLUDE (a, p, q, o),
        CASE WHEN NOT isnan(a) THEN least(greatest(a, 0), 1) END AS availability,
        CASE WHEN NOT isnan(p) THEN least(greatest(p, 0), 1) END AS performance,
        CASE WHEN NOT isnan(q) THEN least(greatest(q, 0), 1) END AS quality,
        CASE WHEN NOT isnan(o) THEN least(greatest(o, 0), 1) END AS oee
    FROM unclipped
),
cells AS (
    SELECT column_name, value::DOUBLE AS value
    FROM cleaned
    UNPIVOT (value FOR column_name IN (availability, performance, quality, oee))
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
