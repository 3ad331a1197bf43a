SELECT if(grouping(product_type) = 1, 'all', 'type') AS scope, product_type, count(*) AS n_rows,
    count(machine_failure) AS n_known, coalesce(sum(machine_failure), 0)::BIGINT AS n_failures,
    100 * n_failures / nullif(n_known, 0) AS failure_rate_pct
FROM sensor_readings
GROUP BY ROLLUP (product_type)
