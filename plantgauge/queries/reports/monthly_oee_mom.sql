WITH months AS (
    SELECT date_trunc('month', shift_date) AS first_day,
        sum(planned_time_min) AS planned, sum(run_time_min) AS run,
        sum(units_produced)::BIGINT AS units, sum(defects)::BIGINT AS bad,
        run / nullif(planned, 0) AS a, units / nullif(0.5 * run, 0) AS p,
        (units - bad) / nullif(units, 0) AS q, a * p * q AS o,
        round(100 * o + sign(o) * 1e-9, 2) AS oee_pct
    FROM production_records
    WHERE year(shift_date) = 2023
    GROUP BY 1
),
compared AS (
    SELECT *, lag(oee_pct) OVER (ORDER BY first_day) AS prev_month_oee,
        (oee_pct - prev_month_oee) / nullif(prev_month_oee, 0) AS change
    FROM months
)
SELECT year(first_day)::INT AS year, month(first_day)::INT AS month, monthname(first_day) AS month_name,
    oee_pct, prev_month_oee, round(100 * change + sign(change) * 1e-9, 2) AS mom_change_pct
FROM compared
