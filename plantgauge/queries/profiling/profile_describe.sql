WITH cells AS (
    SELECT column_name, value::DOUBLE AS value
    FROM production_records
    UNPIVOT (value FOR column_name IN (run_time_min, downtime_min, units_produced, defects))
    WHERE NOT isnan(value)
),
exact AS (
    SELECT column_name, count(*) AS n_values, avg(value) AS mean, stddev_samp(value) AS std_dev,
        min(value) AS min_value, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
        quantile_cont(value, 0.75) AS q3, max(value) AS max_value
    FROM cells
    GROUP BY column_name
)
SELECT column_name, n_values, round_even(round(100 * COLUMNS(* EXCLUDE (column_name, n_values)), 7), 0) / 100
FROM exact
