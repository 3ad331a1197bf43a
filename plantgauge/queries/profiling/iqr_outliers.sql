WITH cells AS (
    SELECT column_name, if(isnan(value), NULL, value::DOUBLE) AS value
    FROM production_records
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (run_time_min, downtime_min, units_produced, defects))
),
fences AS (
    SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM cells
    GROUP BY column_name
)
SELECT column_name, q1, q3, lower_fence, upper_fence,
    count(*) FILTER (value < lower_fence - 1e-9 OR value > upper_fence + 1e-9) AS n_outliers,
    100 * n_outliers / count(*) AS outlier_pct
FROM fences JOIN cells USING (column_name)
GROUP BY column_name, q1, q3, lower_fence, upper_fence
