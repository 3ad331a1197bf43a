SELECT udi,
    CASE WHEN twf = 1 THEN 'TWF' WHEN hdf = 1 THEN 'HDF' WHEN pwf = 1 THEN 'PWF'
        WHEN osf = 1 THEN 'OSF' WHEN rnf = 1 THEN 'RNF' END AS failure_type
FROM sensor_readings
