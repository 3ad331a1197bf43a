WITH cells AS (
    SELECT machine_id, shift,
        CASE WHEN failure_type IN ('TWF', 'HDF', 'PWF', 'OSF', 'RNF') THEN lower(failure_type)
            WHEN failure_type <> '' THEN 'other' ELSE 'no_failure' END AS cell,
        count(*) AS n, coalesce(sum(downtime_min) / nullif(sum(planned_time_min), 0), 0) AS ratio
    FROM production_records
    GROUP BY 1, 2, 3
)
SELECT machine_id, shift,
    coalesce(max(n) FILTER (cell = 'twf'), 0) AS twf_count,
    max(ratio) FILTER (cell = 'twf') AS twf_downtime_ratio,
    coalesce(max(n) FILTER (cell = 'hdf'), 0) AS hdf_count,
    max(ratio) FILTER (cell = 'hdf') AS hdf_downtime_ratio,
    coalesce(max(n) FILTER (cell = 'pwf'), 0) AS pwf_count,
    max(ratio) FILTER (cell = 'pwf') AS pwf_downtime_ratio,
    coalesce(max(n) FILTER (cell = 'osf'), 0) AS osf_count,
    max(ratio) FILTER (cell = 'osf') AS osf_downtime_ratio,
    coalesce(max(n) FILTER (cell = 'rnf'), 0) AS rnf_count,
    max(ratio) FILTER (cell = 'rnf') AS rnf_downtime_ratio,
    coalesce(max(n) FILTER (cell = 'no_failure'), 0) AS no_failure_count,
    max(ratio) FILTER (cell = 'no_failure') AS no_failure_downtime_ratio,
    coalesce(max(n) FILTER (cell = 'other'), 0) AS other_count,
    max(ratio) FILTER (cell = 'other') AS other_downtime_ratio
FROM cells
GROUP BY machine_id, shift
