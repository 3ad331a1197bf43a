WITH labelled AS (
    SELECT machine_failure, len([flag FOR flag IN [twf, hdf, pwf, osf, rnf] IF flag = 1])::INT AS n_flags,
        CASE WHEN twf = 1 THEN 'TWF' WHEN hdf = 1 THEN 'HDF' WHEN pwf = 1 THEN 'PWF'
            WHEN osf = 1 THEN 'OSF' WHEN rnf = 1 THEN 'RNF' END AS cause
    FROM sensor_readings
)
SELECT coalesce(cause, 'No Failure') AS failure_type, n_flags, machine_failure, count(*) AS n_rows,
    (machine_failure = 1 AND n_flags > 0) OR (machine_failure = 0 AND n_flags = 0) AS agrees
FROM labelled
GROUP BY cause, n_flags, machine_failure
