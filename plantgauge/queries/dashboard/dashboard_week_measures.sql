WITH days AS (
    SELECT DATE '2023-01-01' + range::INT AS day, unnest(['Sunday', 'Monday']) AS first_weekday FROM range(365)
),
numbered AS (
    SELECT *, count(*) FILTER (dayofyear(day) = 1 OR dayname(day) = first_weekday)
        OVER (PARTITION BY first_weekday ORDER BY day)::INT AS week_number
    FROM days
),
weeks AS (
    SELECT first_weekday, week_number, min(day) AS first_day, max(day) AS last_day,
        count(production_id) AS record_count, count(production_id) FILTER (isodow(day) >= 6) AS weekend_records,
        coalesce(sum(planned_time_min), 0) AS planned,
        coalesce(sum(run_time_min), 0) AS run,
        coalesce(sum(units_produced), 0)::BIGINT AS units, coalesce(sum(defects), 0)::BIGINT AS bad,
        coalesce(run / nullif(planned, 0), 0) AS a, coalesce(units / nullif(0.5 * run, 0), 0) AS p,
        coalesce((units - bad) / nullif(units, 0), 0) AS q, a * p * q AS o
    FROM numbered LEFT JOIN production_records ON shift_date = day
    GROUP BY 1, 2
)
SELECT first_weekday, week_number, first_day, last_day, record_count, weekend_records, o AS oee
FROM weeks
