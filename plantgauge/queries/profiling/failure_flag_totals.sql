SELECT upper(name) AS flag, coalesce(sum(value), 0)::BIGINT AS total,
    row_number() OVER (ORDER BY total, flag)::INT AS rank_no
FROM sensor_readings
UNPIVOT INCLUDE NULLS (value FOR name IN (twf, hdf, pwf, osf, rnf))
GROUP BY name
