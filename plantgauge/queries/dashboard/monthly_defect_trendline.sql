WITH months AS (
    SELECT date_trunc('month', shift_date)::DATE AS month_start,
        coalesce(sum(defects) / nullif(sum(units_produced), 0), 0) AS defect_rate
    FROM production_records
    WHERE shift_date IS NOT NULL
    GROUP BY month_start
),
points AS (
    SELECT *, date_diff('month', min(month_start) OVER (), month_start) AS elapsed FROM months
)
SELECT month_start, defect_rate, nullif(regr_slope(defect_rate, elapsed) OVER (), 'NaN'::DOUBLE) AS slope,
    regr_intercept(defect_rate, elapsed) OVER () + slope * elapsed AS fitted
FROM points
