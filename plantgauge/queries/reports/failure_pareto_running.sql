WITH counts AS (
    SELECT CASE WHEN twf = 1 THEN 'TWF' WHEN hdf = 1 THEN 'HDF' WHEN pwf = 1 THEN 'PWF'
            WHEN osf = 1 THEN 'OSF' WHEN rnf = 1 THEN 'RNF' END AS failure_type, count(*) AS n
    FROM sensor_readings
    WHERE failure_type IS NOT NULL
    GROUP BY failure_type
)
SELECT failure_type, n AS occurrence_count, row_number() OVER (ORDER BY n DESC, failure_type)::INT AS rank_no,
    round(100 * n / sum(n) OVER () + 1e-9, 1) AS pct_of_total,
    round(100 * sum(n) OVER (ORDER BY n DESC, failure_type) / sum(n) OVER () + 1e-9, 1) AS running_pct
FROM counts
