WITH counts AS (
    SELECT failure_type, count(*) AS n FROM production_records WHERE failure_type <> '' GROUP BY failure_type
)
SELECT failure_type, n AS occurrence_count, row_number() OVER (ORDER BY n DESC, failure_type)::INT AS rank_no,
    round(100 * n / sum(n) OVER () + 1e-9, 1) AS pct_of_total,
    round(100 * sum(n) OVER (ORDER BY n DESC) / sum(n) OVER () + 1e-9, 1) AS cumulative_pct,
    round(100 * sum(n) OVER (ORDER BY n DESC, failure_type) / sum(n) OVER () + 1e-9, 1) AS running_pct
FROM counts
