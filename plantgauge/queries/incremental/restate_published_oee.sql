WITH winners AS (
    SELECT * FROM production_corrections
    WHERE change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY production_id ORDER BY issued_at DESC, correction_id DESC) = 1
), facts AS (
    SELECT false AS corrected, * FROM production_records
    UNION ALL BY NAME
    SELECT true AS corrected, * FROM production_records ANTI JOIN winners USING (production_id)
    UNION ALL BY NAME
    SELECT true AS corrected, * FROM winners WHERE change_kind = 'upsert'
), months AS (
    SELECT corrected, machine_id, year(shift_date)::INT AS year, month(shift_date)::INT AS month,
        count(*) AS n, sum(run_time_min) AS run, sum(units_produced)::BIGINT AS units, sum(defects)::BIGINT AS bad,
        (run / nullif(sum(planned_time_min), 0)) * (units / nullif(0.5 * run, 0))
            * ((units - bad) / nullif(units, 0)) AS o,
        round(o + sign(o) * 1e-9, 4) AS oee
    FROM facts SEMI JOIN machines USING (machine_id)
    WHERE year(shift_date) = 2023
    GROUP BY 1, 2, 3, 4
)
SELECT machine_id, year, month,
    CASE WHEN a.n IS NULL THEN 'added' WHEN b.n IS NULL THEN 'removed' ELSE 'restated' END AS change,
    a.n AS old_shift_count, b.n AS new_shift_count, a.units AS old_total_units, b.units AS new_total_units,
    a.bad AS old_total_defects, b.bad AS new_total_defects, a.oee AS old_oee, b.oee AS new_oee
FROM (FROM months WHERE NOT corrected) a FULL JOIN (FROM months WHERE corrected) b USING (machine_id, year, month)
WHERE (a.n, a.units, a.bad, a.oee) IS DISTINCT FROM (b.n, b.units, b.bad, b.oee)
